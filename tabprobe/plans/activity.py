"""Activity-log jobs over a folder of Parquet tables.

Streaming jobs read ``activity_log`` as a feed, write to a fresh table under
the session's work folder (``tabprobe.work.dir``, else the checkpoint folder)
with its own checkpoint, run until the feed is drained (``availableNow``) and
return the table they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprobe.plans.profiling import read_table
from tabprobe.session import new_output_path
from tabprobe.streaming import eventlog

HOT_ACCOUNT = 1000000000


def _feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/activity_log.parquet"


def _target(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_output_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed, defaults filled, to a new log table; every row kept."""
    target, ckpt = _target(spark, "appended-log")
    eventlog.append_events_stream(spark, _feed_path(data_dir), target, ckpt)
    return spark.read.parquet(target).select(*eventlog.LOG_COLUMNS)


def log_page(
    spark: SparkSession, data_dir: str, uid: int = HOT_ACCOUNT, skip: int = 0, limit: int = 100
) -> DataFrame:
    return eventlog.log_page(read_table(spark, data_dir, "activity_log"), uid, skip, limit)


def log_level_filter(
    spark: SparkSession,
    data_dir: str,
    uid: int = HOT_ACCOUNT,
    skip: int = 0,
    limit: int = 100,
    level: str = "ERROR",
) -> DataFrame:
    page = eventlog.log_page(read_table(spark, data_dir, "activity_log"), uid, skip, limit)
    return eventlog.log_level_filter(page, level)


def latest_events_per_owner(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    log = read_table(spark, data_dir, "activity_log")
    subs = read_table(spark, data_dir, "subscriptions")
    return eventlog.latest_events_per_owner(log, subs, k)


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _target(spark, "deliveries")
    subs = read_table(spark, data_dir, "subscriptions")
    eventlog.delivery_stream(spark, _feed_path(data_dir), subs, target, ckpt)
    return spark.read.schema(eventlog.DELIVERY_SCHEMA).parquet(target)


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event to every connection open at its time that may see it."""
    return _deliveries(spark, data_dir).select("id", "sub_id", "uid", "owner_id")


def live_log_level_filter(spark: SparkSession, data_dir: str, level: str = "ERROR") -> DataFrame:
    return _deliveries(spark, data_dir).where(F.col("level") == F.lit(level)).select("id", "sub_id", "uid", "level")


def live_log_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliveries(spark, data_dir).select(
        "sub_id", "uid", "id", "timestamp", "level", "source", "message", "owner_id"
    )


def log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every event of the feed exactly once, defaults filled, partitioned by UTC date."""
    target, ckpt = _target(spark, "activity-log")
    eventlog.ingest_log_stream(spark, _feed_path(data_dir), target, ckpt)
    return eventlog.read_log(spark, target).select(*eventlog.LOG_COLUMNS)


def log_level_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC day, level and source for the logs page summary; copies count once."""
    return eventlog.daily_level_counts(read_table(spark, data_dir, "activity_log"))
