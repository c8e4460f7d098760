"""Deduplicate passages across documents using de Bruijn graph compaction.

Each k-word window is an edge from its (k - 1)-word prefix to its suffix, so a text is a walk. An
edge's source is its first occurrence. Linking edges as they appear at their sources gives
non-branching paths; any other step between edges is a branch between those paths. Joins find the
branches and where each walk takes them, which compacts the walk into a few repeated paths. A
variant of a common passage therefore splits only its own walk, not the walk of every copy. Each
path is then verified against the words at its source, so hash collisions never link two documents.

Only candidate spans (the `stretch` column) are added to the graph. Identical windows have the same
minimizer, the minimum hash of the shorter n-grams they contain, which changes only about every
k / 3 windows. A window whose minimizer appears in no other document is unique, which prunes most
of a corpus. Walks also never repeat a cycle: a window that recurs within a text is kept or removed
along with its first occurrence in that text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfscope.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    cells,
    to_list_array,
)
from shelfscope.llm.tasks import (
    chunk_slices,
    map_batches,
    row_key,
    stored,
    make_text_udf,
    sanitize_text,
)
from shelfscope.llm.words import Words, sequence_hashes, sliding_reduce, word_array
from shelfscope.operators.ranking import with_row_number
from shelfscope.operators.skew import (
    balanced_join,
    prefilter_by_keys,
    selective_join,
    split_by_key_bitmap,
)
from shelfscope.schemas import quoted
from shelfscope.sources.scratch import materialize, materialize_with_metric

WINDOW_WORDS = 50

# Row keys collide across billions of documents, so they only distinguish rows within a doc_id.
_DOCUMENT_KEY = ["row", "doc_id"]
_RESULT_SCHEMA = (
    StructType().add("text", "string").add("n_words", "long").add("n_removed", "long")
)


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the windows found by `repeated_spans` and add `n_words` and `n_removed`.

    Words are removed with their trailing whitespace; the rest of the text is unchanged. Every row
    is returned, even if no words remain, and null text stays null. Other columns pass through,
    but existing `n_words` and `n_removed` columns are replaced.
    """
    spans_by_doc = repeated_spans(docs, window_words).groupBy(_DOCUMENT_KEY)
    removals = materialize(
        spans_by_doc.agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    )
    passthrough_schema = docs.drop(*_RESULT_SCHEMA.names).schema
    schema = StructType([*passthrough_schema, *_RESULT_SCHEMA])
    keyed_docs = docs.select(
        row_key().alias("row"),
        "doc_id",
        F.struct(*map(quoted, passthrough_schema.names)).alias("others"),
        F.make_valid_utf8("text").alias("text"),
    )
    candidate_docs, unmatched_docs = split_by_key_bitmap(keyed_docs, removals, ["row"])
    annotated_docs = balanced_join(candidate_docs, removals, _DOCUMENT_KEY, "left")
    annotated_docs = annotated_docs.unionByName(
        unmatched_docs, allowMissingColumns=True
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                passthrough, texts, spans = batch[chunk].columns
                results = _apply_cuts(texts, spans, window_words)
                yield pa.record_batch(
                    [*passthrough.flatten(), *results], names=schema.names
                )

    return map_batches(
        annotated_docs.select("others", "text", "cuts"), remove_spans, schema
    )


@stored
def repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Find spans covering every `window_words`-word window that also occurs in a lower doc_id.

    A window that recurs within a text is reported only at its first occurrence in that text.
    Words [`start`, `end`) of `doc_id` (zero-based) match the words starting at `source_start` in
    `source_doc_id`, the first document containing them. Spans may overlap. `row` is the `row_key`.
    Repeats within a document, or across rows sharing a doc_id, are ignored. Null and short texts
    have no spans, and rows with a null doc_id count as neither duplicates nor sources.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = docs.filter(F.isnotnull("doc_id")).select(
        row_key().alias("row"), "doc_id", sanitize_text("text").alias("text")
    )
    candidates = _find_candidate_spans(keyed_docs, window_words)
    candidates, max_windows = materialize_with_metric(candidates, F.max("windows"))
    # A window's coordinate is its candidate span id (`stretch`) * stride + its offset in the span.
    stride = (max_windows or 0) + 1
    occurrences = _edge_occurrences(candidates, window_words, stride)
    branches = materialize(_find_branches(occurrences))
    paths = materialize(_find_repeated_paths(occurrences, branches, stride))
    spans = materialize(_with_span_digests(paths, candidates, window_words, stride))
    sources = spans.filter("is_source").select(
        "source",
        "digest",
        F.col("doc_id").alias("source_doc_id"),
        F.col("start").alias("source_start"),
    )
    return (
        balanced_join(
            spans.filter(~F.col("is_source")), sources, ["source", "digest"], "left"
        )
        .filter(F.col("source_doc_id") < F.col("doc_id"))
        .select("row", "doc_id", "start", "end", "source_doc_id", "source_start")
    )


def _find_candidate_spans(docs: DataFrame, width: int) -> DataFrame:
    """Find maximal runs of `windows` whose minimizers occur in multiple documents.

    The runs are numbered in doc_id order in the `stretch` column.
    """
    runs = materialize(_minimizer_runs(docs, width))
    shared = runs.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared = materialize(shared.filter("is_shared").select("minimizer"))
    candidate_runs = (
        selective_join(runs, shared, ["minimizer"], "left_semi")
        .drop("minimizer")
        .distinct()
    )
    doc_window = Window.partitionBy(_DOCUMENT_KEY).orderBy("start")
    # Gaps and islands: adjacent runs are preceded by the same number of non-candidate windows.
    n_skipped = F.col("start") + F.col("windows") - F.sum("windows").over(doc_window)
    merged_runs = (
        candidate_runs.withColumn("skipped", n_skipped)
        .groupBy("row", "doc_id", "skipped")
        .agg(
            F.min("start").alias("start"), F.sum("windows").cast("int").alias("windows")
        )
    )
    numbered_spans = with_row_number(
        materialize(merged_runs), ["doc_id", "row", "start"], "stretch"
    )
    spans_by_doc = numbered_spans.groupBy(_DOCUMENT_KEY).agg(
        F.collect_list(F.struct("stretch", "start", "windows")).alias("stretches")
    )
    texts = prefilter_by_keys(docs, numbered_spans, ["row"]).dropDuplicates(
        _DOCUMENT_KEY
    )
    passage = F.array_join(
        F.slice("words", F.col("start") + 1, F.col("windows") + width - 1), " "
    )
    return (
        texts.join(spans_by_doc, _DOCUMENT_KEY)
        .select("row", "doc_id", "stretches", word_array("text").alias("words"))
        .select("row", "doc_id", "words", F.inline("stretches"))
        .select("stretch", "row", "doc_id", "start", "windows", passage.alias("text"))
    )


def _minimizer_runs(docs: DataFrame, width: int) -> DataFrame:
    """Run-length encode each text's window minimizers as (`minimizer`, `start`, `windows`)."""
    ngram_size = max(1, 2 * width // 5)

    def find_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"])
        window_starts, bounds = words.windows(width)
        is_new = (
            np.diff(np.maximum.accumulate(words.window_kinds(width)), prepend=-1) > 0
        )
        window_starts, row_idx, position = (
            values[is_new] for values in (window_starts, *cells(np.diff(bounds)))
        )
        minimizers = sliding_reduce(
            sequence_hashes(words.hashes, ngram_size),
            width - ngram_size + 1,
            np.minimum,
        )[window_starts]
        is_consecutive = (position > 0) & (
            window_starts == np.roll(window_starts, 1) + 1
        )
        run_starts = np.flatnonzero(
            ~is_consecutive | (minimizers != np.roll(minimizers, 1))
        )
        return pa.record_batch(
            {
                "row": batch["row"].take(row_idx[run_starts]),
                "doc_id": batch["doc_id"].take(row_idx[run_starts]),
                "minimizer": minimizers[run_starts].view(np.int64),
                "start": position[run_starts].astype(np.int32),
                "windows": np.diff(run_starts, append=len(minimizers)).astype(np.int32),
            }
        )

    run_schema = DataType.fromDDL("minimizer long, start int, windows int")
    return map_batches(
        docs,
        lambda batches: (
            find_runs(batch[chunk])
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        ),
        StructType([*docs.select("row", "doc_id").schema, *run_schema]),
    )


def _edge_occurrences(candidates: DataFrame, width: int, stride: int) -> DataFrame:
    """Return each window's `edge`, `coordinate` and 32-bit hashes of its adjacent edges.

    The hashes are `before` and `after`. For a walk's first edge, `before` hashes the span id so
    that it differs between walks. `end` is the coordinate just past the walk's last edge.
    """

    def hash_windows(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        window_starts, bounds = words.windows(width)
        return to_list_array(
            sequence_hashes(words.hashes, width)[window_starts].view(np.int64), bounds
        )

    edges_udf = make_text_udf(candidates.sparkSession, hash_windows, "array<long>")
    walks = candidates.select("stretch", edges_udf("text").alias("edges"))
    # A non-outer explode would add a filter on the array size, hashing every window twice.
    steps = walks.select(
        "stretch", "edges", F.posexplode_outer("edges").alias("place", "edge")
    )
    position = F.col("place")
    base_coordinate = F.col("stretch") * stride
    return steps.select(
        "edge",
        F.hash(F.coalesce(F.get("edges", position - 1), "stretch")).alias("before"),
        F.hash(F.get("edges", position + 1)).alias("after"),
        (base_coordinate + position).alias("coordinate"),
        (base_coordinate + F.size("edges")).alias("end"),
    )


def _find_branches(occurrences: DataFrame) -> DataFrame:
    """Find steps that enter or leave an edge differently from the edge's first occurrence.

    Returns each `step` hash and the `source` coordinate it leads to.
    """
    min_coordinate = F.min("coordinate")
    contexts = occurrences.groupBy("edge", "before", "after").agg(
        min_coordinate.alias("coordinate")
    )
    contexts = materialize(contexts)
    edge_stats = contexts.groupBy("edge").agg(
        F.count("*").alias("ways"),
        min_coordinate.alias("source"),
        *(
            F.min_by(side, "coordinate").alias(f"first_{side}")
            for side in ("before", "after")
        ),
    )
    incoming = F.struct(_incoming_step_hash().alias("step"), "source")
    outgoing = F.struct(
        _outgoing_step_hash().alias("step"), (F.col("coordinate") + 1).alias("source")
    )
    branch_steps = F.array(
        F.when(F.col("before") != F.col("first_before"), incoming),
        F.when(F.col("after") != F.col("first_after"), outgoing),
    )
    return (
        selective_join(
            contexts, materialize(edge_stats.filter(F.col("ways") > 1)), ["edge"]
        )
        .select(F.explode(branch_steps).alias("turn"))
        .dropna()
        .groupBy("turn.step")
        .agg(F.min("turn.source").alias("source"))
    )


def _incoming_step_hash() -> Column:
    return F.xxhash64("before", F.hash("edge"))


def _outgoing_step_hash() -> Column:
    return F.xxhash64(F.hash("edge"), "after")


def _find_repeated_paths(
    occurrences: DataFrame, branches: DataFrame, stride: int
) -> DataFrame:
    """Split each walk at its branches and keep the paths whose `source` is in an earlier walk."""
    steps = occurrences.select(_incoming_step_hash().alias("step"), "coordinate", "end")
    candidate_steps = materialize(prefilter_by_keys(steps, branches, ["step"]))
    walk_window = Window.partitionBy("end").orderBy("coordinate")
    length = F.coalesce(F.lead("coordinate").over(walk_window), "end") - F.col(
        "coordinate"
    )
    return (
        balanced_join(candidate_steps, branches, ["step"], unique=True)
        .select("coordinate", "source", length.alias("length"))
        .filter(f"source div {stride} < coordinate div {stride}")
    )


def _with_span_digests(
    paths: DataFrame, candidates: DataFrame, width: int, stride: int
) -> DataFrame:
    """Resolve each path and its source to document spans, each with a `digest` of its words."""
    sources = paths.withColumn("coordinate", F.col("source")).distinct()
    span = F.struct(
        (F.col("coordinate") % stride).cast("int").alias("place"),
        (F.col("length") + width - 1).cast("int").alias("n_words"),
        (F.col("coordinate") == F.col("source")).alias("is_source"),
        "source",
    )
    spans_by_candidate = (
        paths.union(sources)
        .groupBy(F.expr(f"coordinate div {stride}").alias("stretch"))
        .agg(F.collect_list(span).alias("spans"))
    )
    passage = F.array_join(F.slice("words", F.col("place") + 1, F.col("n_words")), " ")
    start = (F.col("start") + F.col("place")).cast("long")
    return (
        candidates.join(spans_by_candidate, "stretch")
        .select("row", "doc_id", "start", "spans", F.split("text", " ").alias("words"))
        .select("row", "doc_id", "start", "words", F.inline("spans"))
        .select(
            "row",
            "doc_id",
            start.alias("start"),
            (start + F.col("n_words")).alias("end"),
            "source",
            "is_source",
            F.unhex(F.sha2(passage, 256)).alias("digest"),
        )
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any [start, end) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _removed_words(words: Words, spans: pa.ListArray, width: int) -> np.ndarray:
    """Return the word indices of the windows in `spans` and of their repeats in the same text."""
    row_idx, _ = cells(spans.value_lengths().fill_null(0).to_numpy())
    if not len(row_idx):
        return row_idx
    starts, ends = (
        words.bounds[row_idx] + field.to_numpy() for field in spans.flatten().flatten()
    )
    (window_starts, _), window_ids, n_words = (
        words.windows(width),
        words.window_kinds(width),
        len(words.starts),
    )
    duplicate_starts = window_starts[
        np.isin(
            window_ids,
            window_ids[
                _coverage_mask(starts, ends - width + 1, n_words)[window_starts]
            ],
        )
    ]
    return np.flatnonzero(
        _coverage_mask(duplicate_starts, duplicate_starts + width, n_words)
    )


def _apply_cuts(texts: pa.Array, spans: pa.ListArray, width: int) -> list[pa.Array]:
    """Remove `spans` from `texts` and return the columns of `_RESULT_SCHEMA`."""
    words = Words(texts.fill_null(""))
    removed_idx = _removed_words(words, spans, width)
    row_idx = np.searchsorted(words.bounds, removed_idx, "right") - 1
    n_removed = np.bincount(row_idx, minlength=len(texts))

    next_start = np.append(words.starts, len(words.data))[removed_idx + 1]
    toggles = np.zeros(len(words.data) + 1, bool)
    toggles[words.starts[removed_idx]] = True
    toggles[np.minimum(next_start, words.byte_bounds[row_idx + 1])] ^= True
    keep_mask = ~np.logical_xor.accumulate(toggles[:-1])
    keep_mask[words.byte_bounds[1:] - 1] = False
    bounds = lengths_to_bounds(
        np.add.reduceat(keep_mask, words.byte_bounds[:-1], dtype=np.int64)
    )
    deduped_texts = to_binary_array(words.data[keep_mask], bounds).cast(texts.type)
    nullable_idx = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return [
        deduped_texts.take(nullable_idx),
        pa.array(words.counts),
        pa.array(n_removed),
    ]
