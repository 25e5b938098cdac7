"""Score documents for quality with rules learned from labelled ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from plandelta.llm.rules import RuleEnsemble, train_rules
from plandelta.session import materialise

MAX_TRAINING_ROWS = 20_000
STATISTICS = ["n_words", "word_length", "symbols", "capitals", "digits", "stops", "distinct_words", "echoes"]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by numbers about it; a null or blank one has zeros.

    Words, their length, the shares of symbols, capital letters, digits and sentence
    marks among characters, of distinct words, and of words that equal the one before.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.withColumn("__text", text).withColumn("__words", F.filter(F.split(text, r"[\x09-\x0D\x20]+"), lambda w: w != ""))
    n_words, chars = F.size("__words"), F.greatest(F.length("__text"), F.lit(1))
    words = F.greatest(n_words, F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count("__text", F.lit(pattern)) / chars

    echoes = F.size(F.filter("__words", lambda w, i: (i > 0) & (w == F.get("__words", i - 1))))
    return split.select(
        *[c for c in docs.columns if c != text_col and c not in STATISTICS], n_words.cast("double").alias("n_words"), (F.length("__text") / words).alias("word_length"),
        share(r"[#$%&*|<>{}=~^_\\\[\]]").alias("symbols"), share(r"\p{Lu}").alias("capitals"), share(r"\p{Nd}").alias("digits"),
        share(r"[.!?]").alias("stops"), (F.size(F.array_distinct("__words")) / words).alias("distinct_words"), (echoes / words).alias("echoes"))


def held_out(id_: Column) -> Column:
    """One row in five, by a hash of its id, is kept from training."""
    return F.crc32(id_.cast("string").cast("binary")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                   max_rows: int = MAX_TRAINING_ROWS) -> tuple[DataFrame, RuleEnsemble]:
    """``id_col, score`` for every row of ``docs``, and the model.

    The model sees text statistics only. It is trained on at most about ``max_rows`` labelled rows that are
    not held out, chosen by a hash of their id. Rows without an id are scored, but not used for training;
    repeated rows get equal scores.
    """
    seen = materialise(text_statistics(docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__raw")), "__raw"), "text-statistics")
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("label")).where("__id is not null and label in (0, 1)")
    known = known.where(~held_out(F.col("__id")))
    buckets = 1 << 31  # fine enough for tables of any size
    share = min(1.0, max_rows / max(1, known.count()))
    some = known.where(F.pmod(F.xxhash64(F.col("__id").cast("string")), F.lit(buckets).cast("long")) < share * buckets)
    training = materialise(seen.join(some, "__id"), "quality-training")
    model = train_rules(training, STATISTICS)
    return seen.select(F.col("__id").alias(id_col), model.score().alias("score")), model


def quality_scores_job(spark, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and prediction for every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores, _ = quality_scores(docs, labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
