"""Column expressions for tokenization, sentence splitting and sentiment scoring."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Tokenize lowercased text into runs of Unicode letters; null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def split_sentences(text: Column) -> Column:
    """Split text on periods, exclamation marks, question marks and newlines."""
    return F.split(text, r"[.!?\n]")


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group, returning null if it is empty or there is no match.

    Unlike an empty string, null does not trigger a costly exception inside `try_cast`.
    """
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether text contains any of the literal, case-sensitive terms; null yields false."""
    has_match = reduce(or_, (text.contains(term) for term in terms), F.lit(False))
    return F.coalesce(has_match, F.lit(False))


def sum_word_weights(words_col: str, weights: Mapping[str, int]) -> Column:
    """Sum the weights of the `words` tokens in column `words_col`; unknown words count as 0.

    Spark scans a map literal linearly but optimizes IN to a hash set lookup, so words are grouped
    into one IN list per weight. Building the expression as SQL sends all lists to Spark in one
    call. Words contain only letters, so no escaping is needed.
    """
    by_weight = defaultdict(list)
    for word, weight in sorted(weights.items()):
        if word.isalpha():
            by_weight[weight].append(f"'{word}'")
    if not by_weight:
        return F.lit(0).cast("bigint")
    in_lists = {weight: ", ".join(literals) for weight, literals in by_weight.items()}
    cases = " ".join(
        f"WHEN word IN ({in_list}) THEN {weight:d}L"
        for weight, in_list in in_lists.items()
    )
    weight_sql = (
        f"CASE WHEN word NOT IN ({', '.join(in_lists.values())}) THEN 0L {cases} END"
    )
    return F.expr(f"aggregate({words_col}, 0L, (total, word) -> total + {weight_sql})")


def sentiment_label(score: Column) -> Column:
    """Map the sign of the score to `positive`, `negative` or `neutral`."""
    labels = F.array(F.lit("negative"), F.lit("neutral"), F.lit("positive"))
    return F.get(labels, F.signum(score).cast("int") + 1)
