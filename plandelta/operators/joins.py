"""Join helpers.

* ``contained_pairs`` finds the texts that contain a given part through an index of
  short character sequences; ``containment_pairs`` does so in both directions.
* ``prefix_pairs`` turns the condition "keys equal, or one is a prefix of the
  other" into two hash equi-joins on exploded prefixes, so it never falls back
  to a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prefixes(key: Column, min_len: int = 1) -> Column:
    """Array of every prefix of ``key`` with at least ``min_len`` characters (key itself included)."""
    n = F.length(key)
    return F.when(
        n >= min_len,
        F.transform(F.sequence(F.lit(min_len), n), lambda i: F.left(key, i)),
    ).otherwise(F.array().cast("array<string>"))


def sequences(text: Column, size: int) -> Column:
    """Array of the distinct sequences of ``size`` characters in ``text``, at most one for each of its characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)))


def contained_pairs(texts: DataFrame, parts: DataFrame, text_col: str, part_col: str, size: int) -> DataFrame:
    """Distinct (text_col, part_col) pairs where the text contains the part. Parts have at least ``size`` characters.

    An inverted index lists the texts that hold each sequence of ``size`` characters. Each part looks up only
    the one of its own sequences that the fewest texts hold, and ``contains`` settles the pairs found there. So a
    text gives rows in proportion to its length, and a common word in many titles costs nothing.
    """
    index = texts.select(F.col(text_col).alias("_text")).distinct().select("_text", F.explode(sequences(F.col("_text"), size)).alias("_seq"))
    wanted = (parts.select(F.col(part_col).alias("_part")).where(F.length("_part") >= size).distinct()
              .select("_part", F.explode(sequences(F.col("_part"), size)).alias("_seq")))
    holders = index.groupBy("_seq").agg(F.count(F.lit(1)).alias("_n"))
    # a part with a sequence that no text holds is in none of them
    rarest = (wanted.join(holders, "_seq", "left").groupBy("_part")
              .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_seq")).alias("_r")).where("_r.n > 0").select("_part", F.col("_r._seq").alias("_seq")))
    return (index.join(rarest, "_seq").where(F.contains("_text", "_part"))
            .select(F.col("_text").alias(text_col), F.col("_part").alias(part_col)))


def containment_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str, min_shorter: int) -> DataFrame:
    """Distinct (left_key, right_key) pairs where one key contains the other, both of at least ``min_shorter`` characters."""
    lk = left.select(F.col(left_key).alias("_lk")).where(F.length("_lk") >= min_shorter)
    rk = right.select(F.col(right_key).alias("_rk")).where(F.length("_rk") >= min_shorter)
    a, b = contained_pairs(lk, rk, "_lk", "_rk", min_shorter), contained_pairs(rk, lk, "_rk", "_lk", min_shorter)
    return a.unionByName(b).distinct().toDF(left_key, right_key)


def prefix_pairs(left: DataFrame, right: DataFrame, group_cols: list[str], left_key: str,
                 right_key: str, min_shorter: int = 1) -> DataFrame:
    """Distinct (group..., left_key, right_key) pairs whose keys are equal or
    where one is a prefix of the other, the shorter having ``min_shorter``+ chars.

    Both sides are reduced to distinct keys first, each key is exploded into
    its prefixes and matched by equality in both directions; the result is the
    same as the OR/startswith theta join but fully hash-partitioned.
    """
    lk = left.select(*group_cols, F.col(left_key).alias("_lk")).where(F.length("_lk") >= min_shorter).distinct()
    rk = right.select(*group_cols, F.col(right_key).alias("_rk")).where(F.length("_rk") >= min_shorter).distinct()
    # right key is a prefix of (or equal to) the left key
    l_exp = lk.select(*group_cols, "_lk", F.explode(prefixes(F.col("_lk"), min_shorter)).alias("_p"))
    a = l_exp.join(rk.withColumn("_p", F.col("_rk")), [*group_cols, "_p"]).select(*group_cols, "_lk", "_rk")
    # left key is a prefix of the right key
    r_exp = rk.select(*group_cols, "_rk", F.explode(prefixes(F.col("_rk"), min_shorter)).alias("_p"))
    b = r_exp.join(lk.withColumn("_p", F.col("_lk")), [*group_cols, "_p"]).select(*group_cols, "_lk", "_rk")
    return a.unionByName(b).distinct().withColumnRenamed("_lk", left_key).withColumnRenamed("_rk", right_key)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (group keys of aggregates may be NULL).

    The right side's key columns are renamed first, so both inputs may come
    from the same table (self-join of two aggregates) without ambiguity.
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
