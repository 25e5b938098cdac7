"""Score documents for toxicity with two language models, one of toxic and one of ordinary text.

A word counts by the documents that hold it. Rare words, such as new endings of a known insult, fall back on how
many different words begin alike. Both models share that fallback and its weight, so a word that neither knows
says nothing.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from plandelta.llm.blocks import SMALL_FILES, cut_into_blocks, with_terms
from plandelta.session import materialise

# letters of scripts without spaces are words of their own
WORD = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]|[^\W\u3040-\u30ff\u3400-\u9fff]+")
BEGINNING = 5  # letters of a word that its fallback looks at
MOST_SENT_LABELS = 5_000_000  # labels that are sent to every executor
PARTS, LIMIT = 1000, 32_767  # ratios of words travel as whole thousandths, none beyond the limit
KNOWN, BEGINS = 1, 2


def word_key(word: str) -> int:
    """A number for a word that starts with 23 bits for its beginning; those alone, times 2^40, stand for the beginning."""
    begin = xxhash.xxh64_intdigest(word[:BEGINNING].encode("utf-8", "surrogatepass")) & (1 << 23) - 1
    return begin << 40 | xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) & (1 << 40) - 1 | 1


def beginnings(terms: np.ndarray) -> np.ndarray:
    return np.unique(terms >> 40 << 40)


def read_words():
    """A reader for one block: the distinct lower-case words of each text."""
    known: dict[str, int] = {}

    def rows(batch: pa.RecordBatch):
        out = []
        for id_, text, toxic in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "toxic"))):
            words = set(WORD.findall(text.lower())) if text else ()
            for w in words:
                if w not in known:
                    known[w] = word_key(w)
            out.append(({"id": id_, "toxic": toxic}, np.sort(np.fromiter(map(known.__getitem__, words), np.int64, len(words))), None))
        return out
    return rows


def count_words(terms: np.ndarray, owners: np.ndarray, places: np.ndarray, rows: list) -> dict[str, np.ndarray]:
    """In how many toxic and ordinary training documents of a block each word stands."""
    label = np.array([-1 if row["toxic"] is None else row["toxic"] for row, _, _ in rows])[owners]
    return {name: np.bincount(places[label == k], minlength=len(terms)).astype(np.int32) for k, name in enumerate(("ordinary", "toxic_"))}


def _discounts(n1: float, n2: float, n3: float, n4: float) -> list[float]:
    """What a count of 1, of 2 and of more loses, from how many words have the counts 1 to 4."""
    if not (n1 and n2 and n3):
        return [0.9, 1.2, 1.5]
    y = n1 / (n1 + 2 * n2)
    return [min(max(k - (k + 1) * y * b / a, 0.1), k) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def word_ratios(words: DataFrame) -> DataFrame:
    """``term`` and the logarithm of its chance in toxic over that in ordinary text, in thousandths, for words and for beginnings.

    The row of a beginning holds for words that start so and stand in no training document. ``less_toxic`` and
    ``less_ordinary`` are the same with one document of that kind fewer: what a training document should see of its own
    words. ``words`` has ``term``, ``toxic_`` and ``ordinary``.
    """
    kinds = ("toxic_", "ordinary")
    shape = words.agg(*[F.count_if(F.col(k) == n).alias(f"{k}{n}") for k in kinds for n in (1, 2, 3, 4)], *[F.sum(k).alias(k) for k in kinds],
                      *[F.count_if(F.col(k) > 0).alias(f"{k}types") for k in kinds]).first()
    less = {k: _discounts(*(float(shape[f"{k}{n}"]) for n in (1, 2, 3, 4))) for k in kinds}
    total = {k: float(shape[k] or 0) + 1 for k in kinds}

    def lost(kind: str, n: Column) -> Column:
        one, two, more = less[kind]
        return F.when(n < 1, 0.0).when(n == 1, one).when(n == 2, two).otherwise(more)

    taken = sum(less[k][0] * shape[f"{k}1"] + less[k][1] * shape[f"{k}2"] + less[k][2] * (shape[f"{k}types"] - shape[f"{k}1"] - shape[f"{k}2"]) for k in kinds)
    weight = min(max(taken / sum(total.values()), 0.05), 0.5)
    begin = F.shiftleft(F.shiftright("term", 40), 40)
    begins = words.groupBy(begin.alias("beginning")).agg(
        *[F.count_if(F.col(k) > 0).cast("double").alias(f"{k}begins") for k in kinds], F.count(F.lit(1)).cast("double").alias("begins"))
    types = {k: float(shape[f"{k}types"]) + 1 for k in kinds}

    def fallback(kind: str) -> Column:
        """Share of different words that begin alike, part of it the same for both kinds, over all of these words."""
        begun, either = F.col(f"{kind}begins"), F.col("begins")
        own = F.greatest(begun - lost(kind, begun), F.lit(0.0)) / types[kind]
        return ((1 - weight) * own + weight * (either + 1) / sum(types.values())) / F.greatest(either, F.lit(1.0))

    def ratio(toxic: Column, ordinary: Column) -> Column:
        chance = {k: (1 - weight) * F.greatest(n - lost(k, n), F.lit(0.0)) / total[k] + weight * fallback(k) for k, n in zip(kinds, (toxic, ordinary))}
        thousandths = F.round(PARTS * F.log(chance["toxic_"] / chance["ordinary"]))
        return F.greatest(F.least(thousandths, F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")

    t, o, none = F.col("toxic_").cast("double"), F.col("ordinary").cast("double"), F.lit(0.0)
    unseen = begins.select("*", F.col("beginning").alias("term"), none.alias("toxic_"), none.alias("ordinary"))
    return words.withColumn("beginning", begin).join(begins, "beginning").unionByName(unseen).select(
        "term", ratio(t, o).alias("ratio"), ratio(F.greatest(t - 1, none), o).alias("less_toxic"), ratio(t, F.greatest(o - 1, none)).alias("less_ordinary"))


def compare(values: dict[str, np.ndarray], docs: pa.Table, owners: np.ndarray, places: np.ndarray) -> dict[str, np.ndarray]:
    """Per document, both a mean over its words: of their logarithms, and of the squared ratios, where few strong words stand out."""
    label = np.array([-1 if t is None else t for t in docs.column("toxic").to_pylist()])[owners]
    # terms are in order, so that the beginning of a word is the last one before it
    packed = values["packed"]
    kind = packed & 3
    begin = np.maximum.accumulate(np.where(kind == BEGINS, np.arange(len(packed)), 0))[places]
    found = packed[np.where(kind[places] == KNOWN, places, begin)]
    seen_by = np.where(label == 1, 1, np.where(label == 0, 2, 0))  # which of the packed ratios is meant for a document
    v = ((found >> 2 + 16 * seen_by & 0xFFFF) - LIMIT) / PARTS
    size = np.maximum(np.bincount(owners, minlength=len(docs)), 1)
    strong = np.bincount(owners, np.exp(2 * np.minimum(v, 40)), len(docs)) / size
    return {"mean": np.bincount(owners, v, len(docs)) / size, "strong": np.log(np.where(strong > 0, strong, 1))}


def held_out(id_: Column) -> Column:
    """One row in three, by a hash of its id, is kept from training."""
    return F.crc32(id_.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row.

    All labelled documents that are not held out train the models. Ids with contradicting labels, and rows without an id, do not.
    Null, empty and wordless texts get the score of a text that says nothing. Repeated rows count each; other columns are
    ignored. If all labels agree, every score is near that label; without labels it is one half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    known = known.where(~held_out(F.col("id"))).groupBy("id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
    known = known.select("id", "toxic")
    # a few bytes a label; beyond that, texts and labels meet by a shuffle
    known = F.broadcast(known) if labels.count() <= MOST_SENT_LABELS else known
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known, "id", "left")
    id_type = rows.schema["id"].dataType.simpleString()
    blocks = materialise(cut_into_blocks(rows, f"id {id_type}, toxic int, toxic_ int, ordinary int", read_words, count_words, beginnings),
                         "words-in-blocks", SMALL_FILES)
    terms = blocks.where("term is not null")
    words = terms.where("toxic_ + ordinary > 0").groupBy("term").agg(*[F.sum(k).alias(k) for k in ("toxic_", "ordinary")])
    ratios = materialise(word_ratios(materialise(words, "word-counts")), "word-ratios")
    begins = F.col("term") % (1 << 40) == 0
    found = terms.select("block", "place", "term").join(ratios, "term", "left").where(F.col("ratio").isNotNull() | begins)
    # one number holds the three ratios in 16 bits each, above two bits that tell a word from a beginning
    packed = F.when(begins, BEGINS).otherwise(KNOWN).cast("long")
    for i, name in enumerate(("ratio", "less_toxic", "less_ordinary")):
        packed += F.shiftleft((F.coalesce(name, F.lit(0)) + LIMIT).cast("long"), 2 + 16 * i)
    found = found.select("block", "place", packed.alias("packed"))
    marks = materialise(with_terms(blocks, found, ["packed"], f"id {id_type}, toxic int, mean double, strong double", compare),
                        "word-marks")
    return marks.select(F.col("id").alias(id_col), _calibrate(marks.where("toxic is not null")).alias("score"))


def _calibrate(training: DataFrame) -> Column:
    """Chance of a toxic document from the two means, as if toxic and ordinary documents were equally frequent."""
    counts = {r.toxic: r["count"] for r in training.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return F.lit({0: 0.01, 1: 0.99}.get(next(iter(counts), -1), 0.5))
    table = VectorAssembler(inputCols=["mean", "strong"], outputCol="features").transform(training)
    model = LogisticRegression(labelCol="toxic", regParam=0.001, maxIter=100).fit(table)
    start = float(model.intercept) + math.log(counts[0] / counts[1])
    a, b = (float(c) for c in model.coefficients)
    return 1 / (1 + F.exp(-(F.lit(start) + a * F.col("mean") + b * F.col("strong"))))


def toxicity_scores_job(spark, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score and prediction for every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return toxicity_scores(docs, labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
