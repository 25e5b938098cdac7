"""Root-cause classifier for the issue log (Spark ML).

Issues carry a free-text title and description, a layer and a category;
many lack the root-cause group (``rca_group_category``). A TF-IDF + logistic
regression pipeline learns the group from the labelled issues, tags every
issue with a prediction and a confidence, and routes untagged issues with a
low confidence to human review. Training and scoring run as Spark ML stages
(distributed feature hashing and optimisation), not on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandelta.sources.exports import ExportSet

REVIEW_CONFIDENCE = 0.7
HELD_OUT_MODULUS = 5


def issue_text(issue_log: DataFrame) -> DataFrame:
    """Model input: words of the title and description plus layer and category tokens."""
    def token(prefix: str, c: str):
        return F.concat(F.lit(prefix), F.regexp_replace(F.lower(F.coalesce(F.col(c), F.lit("none"))), r"\W+", "_"))

    text = F.concat_ws(" ", F.coalesce("issue_title", F.lit("")), F.coalesce("rca_description", F.lit("")),
                       token("layer_", "primary_layer"), token("category_", "category"))
    return issue_log.select("issue_id", "rca_group_category", text.alias("text"),
                            (F.col("rca_group_category").isNotNull() & (F.col("issue_id") % HELD_OUT_MODULUS == 0))
                            .alias("held_out"))


def build_pipeline(num_features: int = 1 << 16) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="rca_group_category", outputCol="label"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\w]+", minTokenLength=2),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.1,
                           elasticNetParam=0.0, family="multinomial"),
    ])


def train_issue_model(issue_log: DataFrame) -> PipelineModel:
    """Fit on labelled issues outside the held-out slice (issue_id mod 5 = 0)."""
    data = issue_text(issue_log)
    train = data.where(F.col("rca_group_category").isNotNull() & ~F.col("held_out"))
    return build_pipeline().fit(train)


def score_issues(model: PipelineModel, issue_log: DataFrame) -> DataFrame:
    """One row per issue: given group, predicted group, confidence and held-out flag."""
    data = issue_text(issue_log)
    labels = model.stages[0].labels
    scored = model.transform(data.withColumn("rca_group_category", F.coalesce("rca_group_category", F.lit(labels[0]))))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = to_label.transform(scored)
    original = data.select("issue_id", F.col("rca_group_category").alias("_given"))
    return scored.join(original, "issue_id").select(
        "issue_id", F.col("_given").alias("rca_group_category"), "predicted",
        F.array_max(vector_to_array("probability")).alias("confidence"), "held_out")


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    h = scored.where("held_out")
    return h.agg(F.count(F.lit(1)).alias("held_out_rows"),
                 F.avg((F.col("predicted") == F.col("rca_group_category")).cast("double")).alias("accuracy"))


def review_queue(scored: DataFrame, threshold: float = REVIEW_CONFIDENCE) -> DataFrame:
    """Untagged issues whose predicted group is not confident enough to accept."""
    return scored.where(F.col("rca_group_category").isNull() & (F.col("confidence") < threshold))


def issue_category_classifier(issue_log: DataFrame, model_dir: str | None = None,
                              review_dir: str | None = None) -> DataFrame:
    """Train, score every issue, and optionally keep the model (with its
    held-out accuracy) and write the human-review queue."""
    model = train_issue_model(issue_log)
    scored = score_issues(model, issue_log)
    if model_dir:
        model.write().overwrite().save(f"{model_dir}/model")
        held_out_accuracy(scored).write.mode("overwrite").parquet(f"{model_dir}/held_out_accuracy")
    if review_dir:
        review_queue(scored).write.mode("overwrite").parquet(review_dir)
    return scored


def issue_category_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from plandelta.session import checkpoint_dir
    import uuid

    home = f"{checkpoint_dir(spark).rstrip('/')}/issue_model-{uuid.uuid4().hex}"
    return issue_category_classifier(ExportSet(spark, data_dir).issue_log, f"{home}/model", f"{home}/review_queue")
