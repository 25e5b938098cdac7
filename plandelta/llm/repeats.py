"""Remove long strings that occur more than once anywhere in a corpus.

A window is a string of ``length`` bytes at one place. Its gram is the
sub-string with the smallest hash in it, so equal windows have equal grams, and
neighbouring windows mostly share one. Only stretches of windows whose gram occurs
again are looked at further: stretches with a twin are repeated as a whole, the
others are sorted with all stretches of their gram in a suffix array, where
repeated windows are neighbours with a common prefix of the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from plandelta.llm.suffixes import common_prefixes, order_suffixes
from plandelta.session import materialise

LENGTH = 200
GRAM = 40  # bytes
MAX_STRETCH = 4096  # windows; longer stretches are held as several
CHUNK = 1 << 21  # bytes hashed or sorted together
VARIANTS = 8192  # stretches of one gram sorted in one task; more are dealt to several
FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.frombuffer(b"".join(xxhash.xxh64_digest(bytes([b]), 1) for b in range(256)), np.uint64)

STRETCHES = "id {id}, sum int, start int, n int, gram long, digest long, loops boolean"


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere.

    Returns one row for each row of ``docs``: the id under its own name, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal runs cut out) and ``kept`` (the remaining bytes as binary, as
    a cut may fall inside a character). Texts count as UTF-8, a null one as
    empty. Strings do not run across rows, overlaps within a text count, and all
    strings are judged on the input: every copy goes, the first included. Repeated
    rows are copies of each other. Other columns are ignored.
    """
    known = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = known.select("id", F.hash("text").alias("sum"), "text")  # id and sum name a row even where ids repeat
    kind = known.schema["id"].dataType.simpleString()
    every = materialise(known.mapInPandas(lambda batches: _stretches(batches, length), STRETCHES.format(id=kind)), "stretches")
    again = every.groupBy("gram").agg(F.count("*").alias("times"), F.max("loops").alias("loops")).where("times > 1 or loops").select("gram")
    some = materialise(every.join(again, "gram"), "repeated-grams")

    groups = some.groupBy("gram", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("id", "sum", "start", "n")).alias("first"))
    twins = some.join(groups.where("copies > 1").select("gram", "digest"), ["gram", "digest"], "left_semi").select("id", "sum", "start", "n")
    unsure = groups.groupBy("gram").agg(F.min("copies").alias("least"), F.count("*").alias("variants")).where("least = 1").drop("least")
    pieces = groups.join(unsure, "gram").select(
        "first.*", "gram", (F.col("copies") > 1).alias("known"), F.ceil(F.col("variants") / VARIANTS).cast("int").alias("parts"),
        F.pmod("digest", F.ceil(F.col("variants") / VARIANTS)).cast("int").alias("part"))
    texts = known.alias("t").join(pieces.alias("p"), _same_row("t", "p")).select(
        "p.*", F.substring(F.col("t.text").cast("binary"), F.col("p.start") + 1, F.col("p.n") + length - 1).alias("bytes"))
    sorted_ = (texts.repartition("gram", "part").sortWithinPartitions("gram", "part")
               .mapInPandas(lambda batches: _sorted(batches, length), f"id {kind}, sum int, start int, n int, window long"))
    # a gram dealt to several tasks: its windows meet again by hash, one from each task
    found = (sorted_.groupBy(F.coalesce("window", F.xxhash64("id", "sum", "start")).alias("w"), F.col("window").isNull().alias("sure"))
             .agg(F.collect_list(F.struct("id", "sum", "start", "n")).alias("all")).where("sure or size(all) > 1")
             .select(F.explode("all").alias("s")).select("s.*"))
    spans = twins.unionByName(found).groupBy("id", "sum").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    joined = known.alias("t").join(spans.alias("s"), _same_row("t", "s"), "left").select("t.id", "t.text", "s.spans")
    return joined.mapInPandas(lambda batches: _cut(batches, length),
                              f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def _same_row(a: str, b: str):
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.sum") == F.col(f"{b}.sum"))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _chunks(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive rows of about CHUNK bytes; a longer one stands alone."""
    start, load = 0, 0
    for i, size in enumerate(sizes):
        if load and load + size > CHUNK:
            yield slice(start, i)
            start, load = i, 0
        load += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def _stretches(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [t.encode() for t in batch["text"]]
        sizes = np.array([len(t) for t in texts])
        for rows in _chunks(sizes):
            found = stretches_of(texts[rows], length)
            row = found.pop("row")
            own = batch.iloc[rows]
            yield pd.DataFrame({"id": own["id"].iloc[row].reset_index(drop=True), "sum": own["sum"].to_numpy()[row]} | found)


def stretches_of(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Maximal runs of windows with one gram: row, start, n windows, hash of the
    gram and of all bytes, and whether the gram occurs more than once inside."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    buf = np.frombuffer(b"".join(texts), np.uint8)
    gram = min(GRAM, length)
    if len(buf) < length:
        buf = np.append(buf, np.zeros(length - len(buf), np.uint8))
    n = len(buf)
    up, down = _powers(FACTOR, n), _powers(pow(FACTOR, -1, 1 << 64), n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[buf] * up, out=sums[1:])
    grams = _mix((sums[gram:] - sums[:-gram]) * down[:n - gram + 1])
    high = np.uint64(0xFFFFFFFF00000000)
    low = (grams & high) | np.arange(len(grams), dtype=np.uint64)  # ties go to the leftmost
    span = 1
    while span < length - gram + 1:
        step = min(span, length - gram + 1 - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    at = (low & ~high).astype(np.int64)
    value = grams[at]
    row = np.repeat(np.arange(len(texts)), sizes)
    row = np.append(row, np.full(n - len(row), -1))[:len(value)]
    whole = (row >= 0) & (np.arange(len(value)) + length <= np.append(ends, 0)[row])
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1]
    begin = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    new |= (np.arange(len(new)) - begin) % MAX_STRETCH == 0
    bounds = np.append(np.flatnonzero(new | ~whole), len(new))
    starts, stops = bounds[:-1], bounds[1:]
    starts, stops = starts[whole[starts]], stops[whole[starts]]
    digest = _mix((sums[stops + length - 1] - sums[starts]) * down[starts]) ^ (stops - starts).astype(np.uint64)
    return {"row": row[starts], "start": starts - (ends - sizes)[row[starts]], "n": stops - starts, "gram": value[starts].view(np.int64),
            "digest": digest.view(np.int64), "loops": (at[stops - 1] != at[starts]) | (stops - starts == MAX_STRETCH)}


def _sorted(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Rows come in order of gram and part; blocks end where those change."""
    held, load = [], 0
    for batch in batches:
        key = batch["gram"].to_numpy()
        part = batch["part"].to_numpy()
        sizes = batch["n"].to_numpy() + length - 1
        cuts = np.append(np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1, len(batch))
        if held and len(batch) and (held[-1]["gram"].iloc[-1], held[-1]["part"].iloc[-1]) != (key[0], part[0]) and load >= CHUNK:
            yield _repeated(pd.concat(held), length)
            held, load = [], 0
        start = 0
        for a, b in zip(np.append(0, cuts[:-1]), cuts):
            if load >= CHUNK and a > 0:
                held.append(batch.iloc[start:a])
                yield _repeated(pd.concat(held), length)
                held, load, start = [], 0, a
            load += int(sizes[a:b].sum())
        held.append(batch.iloc[start:])
    if held:
        yield _repeated(pd.concat(held), length)


def _repeated(block: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of repeated windows in a block; for grams dealt to several tasks also one row for each distinct window."""
    n = block["n"].to_numpy().astype(np.int64)
    text = np.frombuffer(b"".join(block["bytes"]), np.uint8)
    offsets = np.cumsum(n + length - 1) - (n + length - 1)
    wanted = np.zeros(len(text) + 1, np.int64)
    np.add.at(wanted, offsets, 1)
    np.add.at(wanted, offsets + n, -1)
    wanted = np.cumsum(wanted[:-1]).astype(bool)
    ordered = order_suffixes(text, wanted, length)
    same = common_prefixes(text, ordered, length) >= length
    twice = np.zeros(len(text) + 1, bool)
    twice[ordered[1:][same]] = True
    twice[ordered[:-1][same]] = True
    piece = np.repeat(np.arange(len(block)), n + length - 1)
    twice[:-1] &= ~block["known"].to_numpy(bool)[piece]
    edge = np.flatnonzero(np.diff(twice.astype(np.int8), prepend=0))
    starts, stops = edge[::2], edge[1::2]
    spread = block["parts"].to_numpy() > 1
    first = np.append(True, ~same)[:len(ordered)]
    lone = ordered[first & spread[piece[ordered]]] if spread.any() else np.zeros(0, np.int64)
    raw = text.tobytes() if len(lone) else b""
    hashes = np.array([xxhash.xxh64_intdigest(raw[i:i + length]) for i in lone], dtype=np.uint64).view(np.int64)
    at = np.concatenate([starts, lone])
    own = block.iloc[piece[at]]
    return pd.DataFrame({"id": own["id"].reset_index(drop=True), "sum": own["sum"].to_numpy(), "start": own["start"].to_numpy() + at - offsets[piece[at]],
                         "n": np.append(stops - starts, np.ones(len(lone), np.int64)),
                         "window": pd.array([None] * len(starts) + hashes.tolist(), dtype="Int64")})


def _cut(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            data, kept, at, removed, runs = text.encode(), [], 0, 0, 0
            for start, stop in sorted((s["start"], s["start"] + s["n"] + length - 1) for s in (spans if spans is not None else ())):
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs, at = runs + 1, start
                removed += max(0, stop - at)
                at = max(at, stop)
            kept.append(data[at:])
            rows.append((len(data), removed, runs, b"".join(kept)))
        yield pd.concat([batch[["id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)


def remove_repeats_job(spark, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur twice are cut."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
