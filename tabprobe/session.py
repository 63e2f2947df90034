"""Session-level helpers: shared folders for checkpoints and working copies."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "tabprobe.work.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session.

    When none is set and Spark runs in local mode (one machine, as in tests),
    a fresh temporary folder is created and set once. On a cluster nothing is
    invented: a machine-local folder would not be shared by the executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if d:
        return d
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="tabprobe-checkpoints-")
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir() or d
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` so later steps read a stored copy.

    The rows are written once as a Parquet table in a new folder under the
    session's shared checkpoint folder and read back: a lost executor cannot
    force the chain before it to be recomputed, and later passes over the
    copy get column pruning and filter pushdown. On a cluster without a
    checkpoint folder this is an error: cached rows can be computed anew after a
    lost executor, and then differ from what earlier steps have seen.
    """
    spark = df.sparkSession
    d = checkpoint_dir(spark)
    if not d:
        raise ValueError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    path = f"{d.rstrip('/')}/tabprobe-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def work_dir(spark: SparkSession) -> str:
    """Root folder for working copies: ``tabprobe.work.dir`` or the checkpoint folder."""
    d = spark.conf.get(WORK_DIR_CONF, None)
    if d:
        return d.rstrip("/")
    c = checkpoint_dir(spark)
    if not c:
        raise ValueError(
            f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder for outputs"
        )
    return c.rstrip("/") + "/tabprobe-work"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one job's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def followed_path(source: str) -> str:
    """``source`` in a form in which ``readStream`` follows a table kept as one file or as a folder of files.

    A stream takes a plain path for a folder; a pattern may match either. Here
    the pattern is the name itself, if it ends in ``.parquet``.
    """
    folder, _, name = source.rstrip("/").rpartition("/")
    if folder and name.endswith(".parquet") and not any(ch in name for ch in "*?[{"):
        return f"{folder}/{{{name}}}"
    return source


WIDE_FIELDS = 20000


class wide_aggregates:
    """Keep whole-stage code generation on for one wide, eager aggregate.

    A profile aggregates many columns at once; its buffer easily passes
    ``spark.sql.codegen.maxFields`` (100), which silently switches the
    aggregate to the interpreted path (several times slower). The limit is
    raised only while the library's own statistics actions run, then restored.
    """

    KEY = "spark.sql.codegen.maxFields"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.old = None

    def __enter__(self):
        self.old = self.spark.conf.get(self.KEY, None)
        current = int(self.old) if self.old else 100
        if current < WIDE_FIELDS:
            self.spark.conf.set(self.KEY, str(WIDE_FIELDS))
        return self

    def __exit__(self, *exc):
        if self.old is None:
            self.spark.conf.unset(self.KEY)
        else:
            self.spark.conf.set(self.KEY, self.old)
        return False


class session_conf:
    """Set SQL settings for the actions run inside the block, then restore them."""

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark, self.settings, self.old = spark, settings, {}

    def __enter__(self):
        for k, v in self.settings.items():
            self.old[k] = self.spark.conf.get(k, None)
            self.spark.conf.set(k, v)
        return self

    def __exit__(self, *exc):
        for k, v in self.old.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)
        return False


def collect_one(df: DataFrame):
    """The single row of a global aggregate, computed with code generation kept on."""
    with wide_aggregates(df.sparkSession):
        return df.collect()[0]
