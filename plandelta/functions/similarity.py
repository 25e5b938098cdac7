"""String similarity as an Arrow-batched pandas UDF, and a bound that saves most of its calls.

Spark has no built-in Jaro-Winkler. The score is computed per pair in a UDF over candidate pairs produced by an
equi-join. ``similarity_bound`` is a plain column expression that no score exceeds, so pairs that cannot
win need not be scored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def jaro(a: str, b: str) -> float:
    """Jaro similarity: match window floor(max len / 2) - 1, half the transpositions
    (whole half: integer division, as common implementations count them)."""
    la, lb = len(a), len(b)
    if la == 0 and lb == 0:
        return 0.0
    if la == 0 or lb == 0:
        return 0.0
    window = max(max(la, lb) // 2 - 1, 0)
    a_hit = [False] * la
    b_hit = [False] * lb
    matches = 0
    for i, ch in enumerate(a):
        lo, hi = max(0, i - window), min(lb, i + window + 1)
        for j in range(lo, hi):
            if not b_hit[j] and b[j] == ch:
                a_hit[i] = b_hit[j] = True
                matches += 1
                break
    if matches == 0:
        return 0.0
    transpositions = 0
    j = 0
    for i in range(la):
        if a_hit[i]:
            while not b_hit[j]:
                j += 1
            if a[i] != b[j]:
                transpositions += 1
            j += 1
    m = float(matches)
    half = transpositions // 2
    return (m / la + m / lb + (m - half) / m) / 3.0


def jaro_winkler(a: str, b: str, prefix_scale: float = 0.1, max_prefix: int = 4, boost_threshold: float = 0.7) -> float:
    """Jaro plus a common-prefix bonus applied only above ``boost_threshold``."""
    j = jaro(a, b)
    if j <= boost_threshold:
        return j
    prefix = 0
    for x, y in zip(a[:max_prefix], b[:max_prefix]):
        if x != y:
            break
        prefix += 1
    return j + prefix * prefix_scale * (1.0 - j)


@pandas_udf(DoubleType())
def jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([None if x is None or y is None else jaro_winkler(x, y) for x, y in zip(a, b)], dtype="float64")


LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789 "


def letter_counts(text: Column) -> Column:
    """How often each of ``LETTERS`` occurs in a text, and how many other characters it has."""
    counts = [F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in LETTERS]
    return F.array(*counts, F.length(text) - sum(counts, F.lit(0)))


def similarity_bound(a: Column, b: Column, a_counts: Column, b_counts: Column, prefix_scale: float = 0.1, max_prefix: int = 4) -> Column:
    """A value that ``jaro_winkler(a, b)`` never exceeds, from lengths, letter counts and the common beginning.

    No more characters can match than both texts have of each kind, and at best none of them is out of order.
    """
    common = F.aggregate(F.zip_with(a_counts, b_counts, lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n).cast("double")
    jaro_bound = F.when(common > 0, (common / F.length(a) + common / F.length(b) + 1) / 3).otherwise(0.0)
    shorter = F.least(F.length(a), F.length(b))
    same = sum(((F.left(a, F.lit(k)) == F.left(b, F.lit(k))) & (shorter >= k)).cast("int") for k in range(1, max_prefix + 1))
    return jaro_bound + same * prefix_scale * (1 - jaro_bound)
