"""Document fingerprints using consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

Each text is a bag of words weighted by term frequency. For every sample, each word draws r and c
from Gamma(2, 1) and beta from U(0, 1). The draws are hash-based, so all documents share them.
With t = floor(ln(weight) / r + beta), the sample is the (word, t) pair that minimizes
a = c / exp(r (t - beta + 1)). Two texts match on a sample with probability equal to their
generalized Jaccard similarity: the sum of per-word minimum weights over the sum of maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.tasks import sanitize_text
from shelfscope.llm.words import word_array
from shelfscope.schemas import quoted

SAMPLES = 64

_SAMPLE_BYTES = 4
# Pruning cutoff, as a multiple of the mean of a text's minimum a. That minimum is exponentially
# distributed with the total weight as its rate, so it exceeds the cutoff with probability
# exp(-16), one in nine million. In that case the sample is arbitrary.
_HORIZON = 16.0


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Compute a hex `fingerprint` of `text` for each distinct value of `keys`, including null.

    Case and word order are ignored. Null, empty and blank texts share one fingerprint. Rows with
    the same keys are treated as one document using each word's maximum count, so duplicate rows
    have no effect. Other columns are ignored. Only the per-sample minima are shuffled.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*map(quoted, keys), sanitize_text("text")).toDF(
        *key_aliases, "text"
    )
    hex_token = F.lower(F.lpad(F.hex(F.min_by("token", "a")), 2 * _SAMPLE_BYTES, "0"))
    sorted_samples = F.sort_array(F.collect_list(F.struct("sample", "digits")))
    return (
        _sample_candidates(_weighted_terms(texts, key_aliases), samples)
        .groupBy(*key_aliases, "sample")
        .agg(hex_token.alias("digits"))
        .groupBy(*key_aliases)
        .agg(F.array_join(sorted_samples["digits"], ""))
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching samples, an unbiased generalized Jaccard estimate."""
    pattern = F.lit(f".{{{2 * _SAMPLE_BYTES}}}")
    left, right = (
        F.regexp_extract_all(column, pattern, 0) for column in (fingerprint, other)
    )
    match_count = F.size(
        F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    )
    return F.try_divide(match_count * 2 * _SAMPLE_BYTES, F.length(fingerprint))


def _weighted_terms(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each row into distinct terms with their count (`weight`) and the row's `total`.

    A text with no words gets an empty-string placeholder so that it is not dropped.
    """
    words = F.col("words")
    padded = F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))
    hashes = F.transform(padded, lambda word: F.xxhash64(word))
    terms = F.col("terms")
    run_ends = F.filter(
        F.sequence(F.lit(1), F.size(terms)),
        lambda end: ~F.get(terms, end - 1).eqNullSafe(F.get(terms, end)),
    )
    run_start = F.coalesce(F.get("run_ends", F.col("run") - 1), F.lit(0))
    return (
        texts.select(*keys, word_array(F.lower("text")).alias("words"))
        .select(*keys, F.sort_array(hashes).alias("terms"))
        .withColumn("run_ends", run_ends)
        # A non-outer explode would add a filter that splits and sorts the words a second time.
        .select("*", F.posexplode_outer("run_ends").alias("run", "end"))
        .select(
            *keys,
            F.get(terms, F.col("end") - 1).alias("term"),
            (F.col("end") - run_start).cast("double").alias("weight"),
            F.size(terms).alias("total"),
            (F.col("run") == 0).alias("is_first"),
        )
    )


def _sample_candidates(terms: DataFrame, samples: int) -> DataFrame:
    """Return the candidate terms for each `sample`, with `a` and a `token` hash of (term, t).

    Four uniform draws give r = -ln(u1 u2), c = -ln(u3 u4) and beta = -ln(u1) / r, which is
    uniform and independent of r. If weight * u2 < 1, then t is 0 and a is c u2; otherwise a is at
    least c u1 u2 / weight. Since c > 1 - u3 u4, most draws can be pruned against `_HORIZON` before
    computing any logarithm. A text's first term is never pruned, so every sample has a candidate.
    """
    u1, u2, u3, u4 = (
        _bits_to_uniform(F.col("bits"), shift) for shift in (0, 16, 32, 48)
    )
    weight, r, beta, t = map(F.col, ["weight", "r", "beta", "t"])
    a_lower_bound = (1 - u3 * u4) * F.when(weight * u2 < 1, u2).otherwise(
        u1 * u2 / weight
    )
    token = F.shiftrightunsigned(F.xxhash64("bits", t), 64 - 8 * _SAMPLE_BYTES)
    return (
        terms.withColumn("sample", F.explode(F.sequence(F.lit(1), F.lit(samples))))
        .withColumn("bits", F.xxhash64("term", "sample"))
        .filter((a_lower_bound * F.col("total") < _HORIZON) | F.col("is_first"))
        .withColumns({"r": -F.log(u1 * u2), "c": -F.log(u3 * u4)})
        .withColumn("beta", -F.log(u1) / r)
        .withColumn(
            "t", F.when(weight * u2 < 1, 0).otherwise(F.floor(F.log(weight) / r + beta))
        )
        .withColumn(
            "a", F.col("c") * F.when(t == 0, u2).otherwise(F.exp(-r * (t - beta + 1)))
        )
        .withColumn("token", token)
    )


def _bits_to_uniform(bits: Column, shift: int) -> Column:
    """Map the 16 bits at offset `shift` to a uniform value in the open interval (0, 1)."""
    return (F.shiftright(bits, shift).bitwiseAND(0xFFFF) + 0.5) * 2.0**-16
