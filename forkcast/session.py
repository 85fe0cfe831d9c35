"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or result tables put them here, so every
    executor (and a restarted driver) can read them.  The setting is read from
    the session; a job never invents a machine-local folder.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # Single-machine session: a local folder is shared by every executor
        # thread, so one is made for this session.
        import tempfile
        folder = tempfile.mkdtemp(prefix="forkcast-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor "
        "can reach (for example an object-store or HDFS path)"
    )


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept by ``DataFrame.checkpoint`` in the shared
    folder.  Spark deletes the files itself when nothing refers to them any
    more, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


class Scratch:
    """Tables that a job writes for its own later steps, in one new folder
    below the shared folder.  Leaving the ``with`` block deletes that folder,
    so whatever outlives the block has to be ``checkpointed`` inside it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_work_path(spark, name)
        self.tables = 0

    def __enter__(self) -> Scratch:
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_) -> None:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder and read it back.

    Used where one expensive frame feeds several outputs or an iterative
    algorithm: a lost executor re-reads the written table instead of
    recomputing the whole lineage.  A written table (unlike
    ``DataFrame.checkpoint``) also starts a fresh logical plan with no
    inherited constraints, which keeps later planning cheap for wide frames."""
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def fits(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max+1),
    which take at most ``max_bytes``: the length of each value as text and 16
    bytes besides."""
    values = [F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) + 16 for name in df.columns]
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(sum(values, F.lit(0)).cast("long")).alias("bytes")).first()
    return size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint only behind a check of rows and bytes; otherwise leave the
    join to the planner (sort-merge / shuffled hash join, AQE skew splitting)."""
    return F.broadcast(df) if fits(df, max_rows) else df
