"""Split a corpus into shards of near equal size without separating equal texts.

Texts are dealt by hash into an ordered row of cells, the atomic groups that stay
whole. The smallest capacity at which consecutive cells fit the given number of
shards is found by binary search. Within it, a shard is closed once it holds its part
of the bytes that are left, so one large text does not leave other shards empty. Only
the cell sizes, whose number is fixed, are looked at together; everything else stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

CELLS = 1 << 16
ROWS_PER_BIN = 100_000
SIZE_OVERHEAD = 8  # bytes stored beside each text
BIN, PLACE = "__bin", "__place"


def shard_by_bytes(docs: DataFrame, n_shards: int, text_col: str = "text", cells: int = CELLS) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row of ``docs``.

    ``size`` is the text's UTF-8 length plus 8 (a null text has no bytes); ``shard``
    runs from 0 to ``n_shards - 1``; ``slot`` numbers the rows of a shard from 0
    without gaps. Rows with equal texts share a shard, nulls with empty texts.
    Among all cuts of the row of cells, the largest shard is as small as can be.
    More cells give finer cuts. Other columns pass through; columns of those three names are
    replaced. An empty table stays empty.
    """
    own = docs.drop("size", "shard", "slot")
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = own.withColumn("size", F.octet_length(text).cast("long") + SIZE_OVERHEAD)
    cell = F.pmod(F.xxhash64(text), F.lit(cells)).cast("int")
    per_cell = sized.groupBy(cell.alias("cell")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    plan = per_cell.agg(F.sort_array(F.collect_list(F.struct("cell", "bytes"))).alias("cells"), F.sum("n").alias("n"))
    found = plan.select(cut_points(F.col("cells"), n_shards).alias("cuts"), "n").first()
    shard = sum(((cell >= start).cast("int") for start in found.cuts or []), F.lit(0))
    spread = [c for c, kind in own.dtypes if c != text_col and kind in ("int", "bigint", "string")] + ["size"]
    bins = (found.n or 0) // ROWS_PER_BIN + 1
    return _numbered(sized.withColumn("shard", shard).withColumn(BIN, F.pmod(F.xxhash64(*spread), F.lit(bins))), spread)


def cut_points(cells: Column, n_shards: int) -> Column:
    """First cell of each shard but the first, for the smallest capacity that fits.

    ``cells`` holds (cell, bytes) in order.
    """
    def filled(capacity: Column, cells: Column = cells) -> Column:
        """Fill shards up to the capacity, in order; keeps where each new one starts."""
        def add(state: Column, one: Column) -> Column:
            fits = state["load"] + one["bytes"] <= capacity
            return F.struct(F.when(fits, state["load"] + one["bytes"]).otherwise(one["bytes"]).alias("load"),
                            F.when(fits | (F.size(state["starts"]) >= n_shards), state["starts"])
                            .otherwise(F.concat(state["starts"], F.array(one["cell"]))).alias("starts"))

        empty = F.struct(F.lit(0).cast("long").alias("load"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(cells, empty, add, lambda state: state["starts"])

    total = F.aggregate(cells, F.lit(0).cast("long"), lambda sum_, one: sum_ + one["bytes"])
    largest = F.coalesce(F.array_max(F.transform(cells, lambda one: one["bytes"])), F.lit(0).cast("long"))

    def halve(range_: Column, _: Column) -> Column:
        middle = F.floor((range_["low"] + range_["high"]) / 2)
        fits = F.size(filled(middle)) < n_shards
        return F.when(range_["low"] >= range_["high"], range_).otherwise(F.struct(
            F.when(fits, range_["low"]).otherwise(middle + 1).alias("low"), F.when(fits, middle).otherwise(range_["high"]).alias("high")))

    def shared_out(capacity: Column) -> Column:
        """Close each shard near its part of the bytes left, if the cells after it still fit the shards after it."""
        full = filled(capacity, F.reverse(cells))  # from the end: the first cell that no longer fits one shard, two shards and so on
        sizes = F.slice(F.sort_array(F.transform(cells, lambda one: one["bytes"]), asc=False), 1, n_shards)
        # cells above an even part of the others fill a shard alone
        others = F.aggregate(sizes, F.struct(total.alias("bytes"), F.lit(n_shards).alias("shards")), lambda rest, size: F.when(
            size * rest["shards"] > rest["bytes"], F.struct((rest["bytes"] - size).alias("bytes"), (rest["shards"] - 1).alias("shards"))).otherwise(rest))

        def add(state: Column, one: Column) -> Column:
            large = one["bytes"] * state["others"]["shards"] > state["others"]["bytes"]
            after = n_shards - 1 - F.size(state["starts"])
            part = (state["left"] + state["load"]) / F.greatest(after + 1 - state["large"], F.lit(1))
            enough = (state["load"] > 0) & (state["load"] + one["bytes"] / 2 > part)
            fits = F.coalesce(F.get(state["full"], after - 1) < one["cell"], F.lit(True))
            closes = (after > 0) & ((state["load"] + one["bytes"] > capacity) | enough & fits)
            return F.struct(F.when(closes, one["bytes"]).otherwise(state["load"] + one["bytes"]).alias("load"), (state["left"] - F.when(large, 0).otherwise(one["bytes"])).alias("left"),
                            (state["large"] - large.cast("int")).alias("large"), state["others"].alias("others"), state["full"].alias("full"),
                            F.when(closes, F.concat(state["starts"], F.array(one["cell"]))).otherwise(state["starts"]).alias("starts"))

        empty = F.struct(F.lit(0).cast("long").alias("load"), others["bytes"].alias("left"), (n_shards - others["shards"]).alias("large"), others.alias("others"), full.alias("full"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(cells, empty, add, lambda state: state["starts"])

    start = F.struct(F.greatest(largest, F.ceil(total / n_shards)).alias("low"), (F.ceil(total / n_shards) + largest).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), start, halve, lambda range_: shared_out(range_["high"]))


def _numbered(placed: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each shard over small bins: rows before the bin, then the place in it."""
    sizes = placed.groupBy("shard", BIN).agg(F.count("*").alias("slot"))
    before = Window.partitionBy("shard").orderBy(BIN).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", BIN, F.coalesce(F.sum("slot").over(before), F.lit(0)).alias("slot"))
    place = F.row_number().over(Window.partitionBy("shard", BIN).orderBy(*order))
    return placed.withColumn(PLACE, place).join(starts, ["shard", BIN]).withColumn("slot", F.col("slot") + F.col(PLACE) - 1).drop(BIN, PLACE)


def shard_documents_job(spark, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    known = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = shard_by_bytes(known, 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
