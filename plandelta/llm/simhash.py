"""Near-duplicate documents by SimHash fingerprints within a bit distance.

Two fingerprints that differ in few bits agree, or nearly agree, on at least one
of several groups of bits (the generalised pigeonhole principle). The groups and
the distance allowed in each are chosen from statistics of the fingerprints, so
that as few candidates as possible have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, inf

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from plandelta.llm.components import connected_components
from plandelta.session import materialise

BITS = 64


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text: ASCII letters lower-cased, words split at
    ASCII white space, one XXH64 vote per shingle. No words: 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    votes = b"".join(xxhash.xxh64_digest(b" ".join(words[i:i + shingle_words]), 42)
                     for i in range(max(1, len(words) - shingle_words + 1)))
    bits = np.unpackbits(np.frombuffer(votes, np.uint8)).reshape(-1, BITS)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(bits)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_distance`` bits.

    Returns ``doc_id, fingerprint, component_id`` for every row: the fingerprint as
    a signed long and the smallest id reachable over any chain of links. Equal
    fingerprints are always linked; null, empty and blank texts have fingerprint
    0 and are linked like any other. Other columns are ignored. A row without
    an id joins its group, but never names it; repeated rows come back repeated.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be 0 to 4")
    marked = materialise(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
                         "fingerprints")
    nodes = materialise(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(links(nodes.select("fingerprint"), max_distance))
    grouped = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``(a, b)`` that connect distinct fingerprints within ``max_distance`` bits.

    Every such pair is connected, directly or over a common neighbour. Pairs are
    compared inside buckets of fingerprints that agree on a group of bits. Where
    a bucket is so full that comparing its pairs costs more than listing the
    neighbours of its members, members meet at the fingerprints half-way between
    them instead, of which each has a fixed number.
    """
    groups = plan_groups(*bit_statistics(nodes), max_distance)
    near, far = max_distance // 2, max_distance - max_distance // 2
    neighbours = sum(comb(BITS, k) for k in range(far + 1))

    def keys(part: int, bits: list[int], flips: list[int]) -> Column:
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(_mask(bits))))
        return F.transform(_longs(flips), lambda flip: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("key")))

    def keyed(flips_of) -> DataFrame:
        every = F.concat(*[keys(i, bits, flips_of(bits, allowed)) for i, (bits, allowed) in enumerate(groups)])
        return nodes.select("fingerprint", F.explode(every).alias("k")).select("k.part", "k.key", "fingerprint")

    postings = keyed(lambda bits, allowed: [0])
    probes = keyed(_flips)
    full = postings.groupBy("part", "key").count().where(F.col("count") > 2 * neighbours).select("part", "key")
    sparse = postings.join(full, ["part", "key"], "left_anti")
    pairs = (sparse.withColumnRenamed("fingerprint", "b").join(probes.withColumnRenamed("fingerprint", "a"), ["part", "key"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).select("a", "b"))
    crowded = probes.join(full, ["part", "key"], "left_semi").select("fingerprint").distinct()
    ball = crowded.select("fingerprint", F.explode(_longs(_flips(range(BITS), far))).alias("flip"))
    centre = F.min(F.when(F.bit_count("flip") <= near, F.col("fingerprint"))).alias("a")
    stars = (ball.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
             .agg(centre, F.collect_list("fingerprint").alias("all")).where("a is not null")  # at most one entry per neighbour
             .select("a", F.explode("all").alias("b")).where("a != b"))
    return pairs.unionByName(stars)


def bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy(">i8").view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pd.DataFrame({"at": range(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    sums = dict(nodes.mapInPandas(partial, "at int, n long").groupBy("at").agg(F.sum("n")).collect())
    counts = np.array([sums.get(i, 0) for i in range(BITS * BITS + 1)], dtype=float)
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def plan_groups(n: int, both: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with the distance to probe in each.

    With m groups, allowances that add up to ``max_distance - m + 1`` miss no pair;
    an allowance of -1 leaves a group out. For each m, dynamic programming finds
    the allowances with the fewest expected probes and candidates.
    """
    n = max(n, 2)
    one = np.diag(both) / n
    agree = one ** 2 + (1 - one) ** 2
    p11 = both / n
    p10, p01 = one[:, None] - p11, one[None, :] - p11
    agree_both = p11 ** 2 + p10 ** 2 + p01 ** 2 + (1 - p11 - p10 - p01) ** 2
    tied = agree_both / np.outer(agree, agree)

    def cost(bits: list[int], allowed: int) -> float:
        if allowed < 0:
            return 0.0
        apart = np.zeros(allowed + 1)  # chance that a random pair differs in k bits of the group
        apart[0] = 1.0
        for k, b in enumerate(bits):
            same = min(1.0, agree[b] * max([1.0, *tied[b, bits[:k]]]))
            apart = same * apart + (1 - same) * np.append(0, apart[:-1])
        return n * n / 2 * apart.sum() + n * sum(comb(len(bits), k) for k in range(allowed + 1))

    best, chosen = inf, []
    for m in range(1, max_distance + 3):
        groups = _correlated_groups(tied, m)
        plans = {0: (0.0, [])}  # allowance used so far, counted from -1 a group
        for bits in groups:
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (so_far, picks) in plans.items():
                for allowed in range(-1, max_distance - used + 1):
                    total = so_far + cost(bits, allowed)
                    if total < step.get(used + allowed + 1, (inf,))[0]:
                        step[used + allowed + 1] = (total, [*picks, allowed])
            plans = step
        total, picks = plans.get(max_distance + 1, (inf, []))
        if total < best:
            best, chosen = total, [(g, a) for g, a in zip(groups, picks) if a >= 0]
    return chosen


def _correlated_groups(tied: np.ndarray, m: int) -> list[list[int]]:
    """Deal the bits into m groups of near equal width, bits that tend to agree together."""
    free, groups = set(range(BITS)), []
    for left in range(m, 0, -1):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < (len(free) + len(group)) / left:
            group.append(max(sorted(free), key=lambda b: tied[b, group].mean()))
            free.discard(group[-1])
        groups.append(group)
    return groups


def _mask(bits) -> int:
    return sum(1 << b for b in bits)


def _flips(bits, allowed: int) -> list[int]:
    return [_mask(c) for k in range(allowed + 1) for c in combinations(bits, k)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(_signed(v)).cast("long") for v in values])


def near_duplicates_job(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
