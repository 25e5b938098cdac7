"""Look up figures of a whole corpus for the terms of each document.

A table of terms (words, pairs of tokens) grows with the corpus, so no task can hold it, and joining it with
every term of every document would shuffle the corpus several times. Here documents are cut into blocks of
bounded size. A block numbers its distinct terms, each document keeps the numbers of its own, and only the
block's terms meet the corpus-wide table. A term in every document is then one row for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

BLOCK_CHARS = 24_000_000  # the larger, the fewer blocks a frequent term is looked up for
TERM_ROWS = 50_000  # rows of terms in one Arrow batch
FAR = 65_535  # a step that leads to no term yet
#: How to write blocks: rising numbers as differences.
SMALL_FILES = {"parquet.writer.version": "PARQUET_2_0", "compression": "zstd"}
Row = tuple[dict, np.ndarray, np.ndarray | None]


def to_steps(places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising numbers of terms as steps of two bytes from one to the next, and how many steps each document has.

    ``sizes`` are the terms of each document. A long way is several steps of ``FAR`` and a last one.
    """
    ends = np.cumsum(np.append(0, sizes))
    ways = np.diff(places, prepend=0)
    starts = ends[:-1][sizes > 0]
    ways[starts] = places[starts]
    last = np.cumsum(ways // FAR + 1)
    steps = np.full(last[-1] if len(last) else 0, FAR, np.uint16)
    steps[last - 1] = ways % FAR
    return steps, np.diff(np.append(0, last)[ends])


def from_steps(steps: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of terms behind the steps, and the document of each."""
    gone = np.cumsum(np.append(0, steps.astype(np.int64)))
    owners = np.repeat(np.arange(len(sizes)), sizes)
    places = gone[1:] - gone[np.cumsum(sizes) - sizes][owners]
    there = steps != FAR
    return places[there], owners[there]


def _documents(schema: pa.Schema, block: int, rows: list[Row], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of documents: own columns, steps between the numbers of their terms and how often each occurs."""
    ends = np.cumsum([0, *(len(terms) for _, terms, _ in rows)])
    for start in range(0, len(rows), 1000):
        part = rows[start:start + 1000]
        own = ends[start:start + len(part) + 1]
        steps, sizes = to_steps(places[own[0]:own[-1]], np.diff(own))
        at = 2 * np.cumsum(np.append(0, sizes))
        columns = {"block": pa.array(np.full(len(part), block)),
                   "places": pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(steps)])}
        if "times" in schema.names:
            columns["times"] = pa.ListArray.from_arrays(pa.array((own - own[0]).astype(np.int32)), np.concatenate([times for _, _, times in part]))
        yield pa.RecordBatch.from_arrays(
            [columns[f.name] if f.name in columns else pa.array([row.get(f.name) for row, _, _ in part], f.type) for f in schema], schema=schema)


def _terms(schema: pa.Schema, block: int, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    size = len(columns["term"])
    for start in range(0, size, TERM_ROWS):
        part = {k: v[start:start + TERM_ROWS] for k, v in columns.items()}
        part |= {"place": np.arange(start, start + len(part["term"]), dtype=np.int32)}
        part |= {"block": np.full(len(part["term"]), block)}
        yield pa.RecordBatch.from_arrays([pa.array(part[f.name], f.type) if f.name in part else pa.nulls(len(part["term"]), f.type) for f in schema],
                                         schema=schema)


def cut_into_blocks(docs: DataFrame, columns: str, read: Callable[[], Callable[[pa.RecordBatch], Iterable[Row]]],
                    describe: Callable[[np.ndarray, np.ndarray, np.ndarray, list[Row]], dict[str, np.ndarray]],
                    more: Callable[[np.ndarray], np.ndarray] | None = None, text_col: str = "text") -> DataFrame:
    """Two kinds of rows: documents (``term`` is null) and the terms of each block.

    ``read()`` starts a reader for a block. It turns a batch into rows: own columns, distinct terms (longs, rising), and
    how often each occurs, if the ``columns`` have ``times``. ``describe(terms, owners, places, rows)`` adds columns
    to the distinct terms of a block, where the document ``owners[i]`` holds the term ``places[i]``. ``more(terms)`` names further terms
    to look up that no document holds. Terms are numbered in rising order. Write the result before use: block numbers hold for
    one run of a task only.
    """
    schema = docs.sparkSession.createDataFrame([], f"block long, {columns}, places binary, term long, place int").schema

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        layout, reader = to_arrow_schema(schema), read()
        block, rows, chars = TaskContext.get().partitionId() << 32, [], 0

        def finish() -> Iterator[pa.RecordBatch]:
            held = np.concatenate([terms for _, terms, _ in rows])
            owners = np.repeat(np.arange(len(rows)), [len(terms) for _, terms, _ in rows])
            terms, places = np.unique(np.concatenate([held, more(held)]) if more else held, return_inverse=True)
            places = places[:len(held)]
            yield from _documents(layout, block, rows, places)
            yield from _terms(layout, block, {"term": terms} | describe(terms, owners, places, rows))

        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                rows += reader(part)
                chars += part.column(text_col).nbytes
                if chars >= BLOCK_CHARS:
                    yield from finish()
                    block, rows, chars, reader = block + 1, [], 0, read()
        if rows:
            yield from finish()

    return docs.mapInArrow(blocks, schema)


def with_terms(blocks: DataFrame, values: DataFrame, names: list[str], columns: str,
               sum_up: Callable[[dict[str, np.ndarray], pa.Table, np.ndarray, np.ndarray], dict[str, np.ndarray]]) -> DataFrame:
    """Give every document the figures of its terms.

    ``values`` has ``block``, ``place`` and the numbers ``names``. ``sum_up(values, docs, owners, places)`` gets them as arrays, with zero
    for terms that it lacks, and returns one value a document for each new column. ``columns`` are the columns of the result.
    """
    schema = blocks.sparkSession.createDataFrame([], columns).schema

    def join(docs: pa.Table, found: pa.Table) -> pa.Table:
        from pyspark.sql.pandas.types import to_arrow_schema

        layout = to_arrow_schema(schema)
        if not len(docs):
            return layout.empty_table()
        held = docs.column("places").to_pylist()
        places, owners = from_steps(np.frombuffer(b"".join(held), np.uint16), np.array([len(steps) // 2 for steps in held]))
        at, size = found.column("place").to_numpy(), int(places.max(initial=-1)) + 1
        looked_up = {}
        for name in names:
            column = found.column(name).to_numpy()
            looked_up[name] = np.zeros(size, column.dtype)
            looked_up[name][at] = column
        made = sum_up(looked_up, docs, owners, places)
        return pa.table([pa.array(made[f.name], f.type) if f.name in made else docs.column(f.name).cast(f.type) for f in layout], schema=layout)

    return (blocks.where("term is null").drop("term", "place").groupBy("block")
            .cogroup(values.select(F.col("block").alias("of_block"), "place", *names).groupBy("of_block")).applyInArrow(join, schema))
