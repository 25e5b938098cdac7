"""Session settings and shared-storage helpers.

Jobs expect timestamps without zone (exports carry wall-clock times), AQE on
for runtime re-planning and skew splitting, and a checkpoint folder on shared
storage for materialised intermediates.
"""

from __future__ import annotations

import tempfile
import uuid

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for a large cluster: many initial shuffle partitions that AQE
# coalesces to ~256 MB each, input splits of 256 MB, skew splitting for
# partitions 5x the median, and broadcasts only under 64 MB measured size.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "plandelta",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for
    (``cluster=True`` adds the large-cluster sizing of ``CLUSTER_CONF``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint dir). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="plandelta-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialise(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage (a lost executor recomputes from the written files, not from
    the raw exports) and lets several consumers share one computation while
    keeping column pruning and filter pushdown on the re-read. ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.options(**(options or {})).mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_views_of_this_run: dict[tuple[str, ...], tuple[str, str]] = {}


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths``: their names, sizes and times of change.

    Only file metadata is read. Each task folds its files into a few numbers, so nothing grows with their count.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    one = F.concat_ws("|", "path", F.col("length").cast("string"), F.col("modificationTime").cast("string"))
    row = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64(one)), F.bit_xor(F.xxhash64(one, F.lit(1)))).first()
    return "-".join(format((v or 0) % (1 << 64), "x") for v in row)


def saved_view(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``build``, written once for each state of its input files and read by every later caller.

    It lies in the shared folder under ``views/``, by name and state of the inputs, so other sessions find it too.
    A view counts once its record is written; a build that stops half-way leaves none. When the inputs have
    changed, the new view replaces the outdated one if this process wrote that; views of other processes stay.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")
    state = files_state(spark, inputs)
    records = f"{root}/views/{name}/records-{state}"

    def finished() -> str | None:
        try:
            row = spark.read.schema("path string").json(records).agg(F.min("path")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row[0]

    path = finished()
    if path is None:
        path = f"{root}/views/{name}/table-{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(path, compression="zstd")
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").json(records)
        key = (root, name, *inputs)
        for outdated in _views_of_this_run.pop(key, ()):
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(outdated)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        _views_of_this_run[key] = records, path
    return spark.read.parquet(path)
