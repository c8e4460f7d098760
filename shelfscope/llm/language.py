"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.arrays import lengths_to_bounds, to_flat_bytes
from shelfscope.llm.tasks import chunk_slices, map_batches, make_text_udf, sanitize_text

UNDETERMINED = "und"
HIGH_CONFIDENCE_SCORE = 0.65
MAX_ORDER = 4
BUCKET_BITS = 17
# Caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256

_LETTER = r"\pL"
_LOG_UNKNOWN = np.log(0.01)
_BUCKETS = 1 << BUCKET_BITS
# Zero-weight bucket for n-grams that would cross into the next text.
_NULL_BUCKET = _BUCKETS
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes classifier. `log_likelihoods` has a row per language and a column per bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.1) -> LanguageIdentifier:
        """Train on the full `text` of every row with a non-null `lang`, including duplicates."""
        labelled_df = docs.filter(F.isnotnull("lang")).select(
            "lang", sanitize_text("text").alias("text")
        )
        lang_counts = (
            labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        languages = tuple(language for language, _ in lang_counts)
        totals = (
            map_batches(
                labelled_df,
                lambda batches: _count_ngrams(batches, languages),
                "language int, bucket int, count long",
            )
            .groupBy("language", "bucket")
            .agg(F.sum("count"))
        )
        lang_idx, bucket, count = (
            column.to_numpy() for column in totals.toArrow().columns
        )
        counts = np.full((len(languages), _BUCKETS), smoothing)
        counts[lang_idx, bucket] += count
        log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        doc_counts = np.array([doc_count for _, doc_count in lang_counts], float)
        log_priors = np.log(doc_counts / doc_counts.sum())
        return cls(languages, log_priors, np.pad(log_likelihoods, ((0, 0), (0, 1))))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite `lang_pred` and its posterior probability, `score`.

        Only `text` is read. If it is null or has no letters, or the model has no languages, the
        result is `und` with score 0. Ties go to the language that sorts first. The posterior
        includes an unknown-language class with uniform n-grams, so unseen scripts score near 0.
        """
        prediction = self._prediction(docs)
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = HIGH_CONFIDENCE_SCORE
    ) -> DataFrame:
        """Keep rows scoring at least `min_score`, or rows with letters if the model is empty."""
        if not self.languages:
            return docs.filter(sanitize_text("text").rlike(_LETTER))
        return docs.filter(self._prediction(docs)["score"] >= min_score)

    def _prediction(self, docs: DataFrame) -> Column:
        spark = docs.sparkSession
        schema = "lang string, score double"
        bc_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: bc_model.value.predict(texts), schema
        )("text")

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability.

        Multiplies the texts' sparse n-gram matrix by the model weights and takes the argmax.
        """
        lang_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            letters, bounds = _normalize_letters(texts)
            logits = np.repeat(
                np.append(self.log_priors, _LOG_UNKNOWN)[:, None], len(texts), axis=1
            )
            for offset, buckets in enumerate(_ngram_buckets(letters, bounds)):
                for lang_logits, weights in zip(logits, self.log_likelihoods):
                    lang_logits += np.add.reduceat(weights.take(buckets), bounds[:-1])
                logits[-1] -= np.log(_BUCKETS) * np.maximum(np.diff(bounds) - offset, 0)
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            lang_idx[has_letter] = logits[:-1].argmax(axis=0)[has_letter]
            score[has_letter] = np.exp(
                logits[:-1].max(axis=0) - np.logaddexp.reduce(logits)
            )[has_letter]
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays([labels, score], ["lang", "score"])


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts so that a frequent n-gram is shuffled only once per task."""
    counts_by_lang = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_lang.setdefault(
                language, np.zeros(_BUCKETS + 1, np.int64)
            )
            for chunk in chunk_slices(texts):
                for buckets in _ngram_buckets(*_normalize_letters(texts[chunk])):
                    counts += np.bincount(buckets, minlength=_BUCKETS + 1)
    for language, counts in counts_by_lang.items():
        nonzero = np.flatnonzero(counts[:_NULL_BUCKET]).astype(np.int32)
        lang_idx = np.full_like(nonzero, languages.index(language))
        yield pa.record_batch(
            {"language": lang_idx, "bucket": nonzero, "count": counts[nonzero]}
        )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table: lowercase for letters and combining marks, otherwise 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters as code points, along with each text's bounds.

    A single 0 separates words and pads both ends of each text.
    """
    code_points = np.frombuffer(
        str(to_flat_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    bounds = lengths_to_bounds(pc.utf8_length(texts).to_numpy())
    letters = np.insert(
        _case_folding_table().take(code_points), np.repeat(bounds, 2)[1:-1], 0
    )
    starts = bounds[:-1] + 2 * np.arange(len(texts))
    keep_mask = (letters != 0) | (np.roll(letters, 1) != 0)
    keep_mask[starts] = True
    return letters[keep_mask], lengths_to_bounds(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


def _ngram_buckets(letters: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram starting at each position."""
    hashes = np.zeros_like(letters)
    boundary_positions = []
    for offset in range(MAX_ORDER):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(letters, -offset) + 1
        ) * _MULTIPLIER
        buckets = (hashes >> (32 - BUCKET_BITS)).astype(np.intp)
        for positions in boundary_positions:
            buckets[positions] = _NULL_BUCKET
        boundary_positions.append(np.maximum(bounds[1:] - offset - 1, bounds[:-1]))
        yield buckets
