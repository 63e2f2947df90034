"""The activity log: paging, per-account feeds and live routing to connections.

Batch queries read the log table; the streaming jobs read the feed with
``readStream`` (explicit schema), process each micro-batch with ordinary
DataFrame operations in ``foreachBatch`` and append to Parquet tables with a
checkpoint.

Exactly-once without unbounded state: a redelivered event is identical to
its first copy, including its timestamp, so both land in the same UTC-date
partition. Each micro-batch drops in-batch copies, then anti-joins its ids
against only the date partitions it touches in the target table. A batch
replayed after a crash therefore adds nothing twice, and no watermark is
needed, so late events are never dropped.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tabprobe.session import followed_path, materialize, session_conf

LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("owner_id", T.LongType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
DELIVERY_SCHEMA = T.StructType([T.StructField("sub_id", T.LongType()), T.StructField("uid", T.LongType()), *LOG_SCHEMA.fields])
DEFAULT_LEVEL = "INFO"
DEFAULT_SOURCE = "SYSTEM"
DAY_MICROS = 86_400_000_000
BUCKET_SECONDS = 3600
"""Shortest time range that turns 'connection open at t' into an equi-join; longer ones are 4, 16, 64 ... times as long."""
RANGE_LEVELS = 14
"""Lengths of time ranges; the longest covers thousands of years."""
EVENTS_PER_SLICE = 100_000
"""Events of one account and time range that one task matches with connections."""


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def fill_defaults(df: DataFrame) -> DataFrame:
    """level NULL becomes INFO and source NULL becomes SYSTEM; given values stay as they are."""
    return df.withColumns(
        {
            "level": F.coalesce(F.col("level"), F.lit(DEFAULT_LEVEL)),
            "source": F.coalesce(F.col("source"), F.lit(DEFAULT_SOURCE)),
        }
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# ---------------------------------------------------------------- batch queries


def top_distinct(df: DataFrame, order: list[Column], key: str, k: int) -> DataFrame:
    """The first k rows under ``order``, one per ``key`` (copies are identical rows).

    Uses a bounded top-n (``TakeOrderedAndProject``) and widens n only when
    copies fill the first n rows, so no full sort or full dedup is needed.
    """
    n = max(k, 1)
    while True:
        top = df.orderBy(*order).limit(n)
        r = top.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("keys")).collect()[0]
        if r["keys"] >= k or r["rows"] < n:
            return top.dropDuplicates([key]).orderBy(*order).limit(k)
        n *= 4


def visible_to(log: DataFrame, uid: int) -> DataFrame:
    """An account's own events plus the ownerless ones (pushed down to the scan)."""
    return log.where((F.col("owner_id") == F.lit(uid)) | F.col("owner_id").isNull())


def newest_first() -> list[Column]:
    return [F.col("timestamp").desc(), F.col("id").desc()]


def partition_dates(log: DataFrame) -> list[dt.date]:
    """Dates of the ``event_date`` partitions of a log table, newest first; none if it has no such partitions.

    They are read off the names of the table's files, which Spark has listed already.
    """
    names = (re.search(r"/event_date=(\d{4}-\d\d-\d\d)/", f) for f in log.inputFiles())
    return sorted({dt.date.fromisoformat(m[1]) for m in names if m}, reverse=True)


def newest_events(log: DataFrame, uid: int, k: int) -> DataFrame:
    """The k newest events that an account may see, one row per id.

    A log partitioned by ``event_date``, the UTC date of its events, is walked
    from the newest date on: first one date, then four, sixteen and so on, until
    k events are found. Older partitions are never opened. Events without a
    time come last, so only a walk through all dates looks at them.
    """
    dates = partition_dates(log) if "event_date" in log.columns else []
    n = 1
    while n < len(dates):
        recent = visible_to(log.where(F.col("event_date") >= F.lit(dates[n - 1])), uid)
        top = top_distinct(recent, newest_first(), "id", k)
        if top.count() >= k:
            return top
        n *= 4
    return top_distinct(visible_to(log, uid), newest_first(), "id", k)


def log_page(log: DataFrame, uid: int, skip: int = 0, limit: int = 100) -> DataFrame:
    """Positions skip+1 .. skip+limit of the account's feed, newest first; values as stored."""
    top = newest_events(log, uid, skip + limit)
    w = Window.orderBy(*newest_first())
    ranked = top.select(F.row_number().over(w).cast("bigint").alias("rank"), *LOG_COLUMNS)
    return ranked.where(F.col("rank") > skip).orderBy("rank")


def log_level_filter(page: DataFrame, level: str = "ALL") -> DataFrame:
    """A fetched page, one level or ALL, oldest first. The filter follows the page limit."""
    if level != "ALL":
        page = page.where(F.col("level") == F.lit(level))
    return page.select(*LOG_COLUMNS).orderBy(F.col("timestamp").asc(), F.col("id").asc())


def latest_events_per_owner(log: DataFrame, subscriptions: DataFrame, k: int = 100) -> DataFrame:
    """The k newest visible events of every connected account.

    Owned events keep at most k per owner through a rank filter, which Spark
    turns into a partial per-group limit before the shuffle, so an account
    owning a third of the log sends only k rows per map task. Ownerless events
    are reduced once to the global k newest and attached to every account.
    """
    accounts = subscriptions.select("uid").distinct()
    events = log.select("id", "timestamp", "owner_id")
    owner_w = Window.partitionBy("owner_id").orderBy(*newest_first())
    owned = (
        events.where(F.col("owner_id").isNotNull())
        .join(accounts, F.col("owner_id") == F.col("uid"), "left_semi")
        .withColumn("r", F.dense_rank().over(owner_w))
        .where(F.col("r") <= k)
        .dropDuplicates(["owner_id", "id"])
        .select(F.col("owner_id").alias("uid"), "id", "timestamp")
    )
    shared = top_distinct(events.where(F.col("owner_id").isNull()), newest_first(), "id", k)
    everyone = accounts.crossJoin(F.broadcast(shared.select("id", "timestamp")))
    w = Window.partitionBy("uid").orderBy(*newest_first())
    return (
        owned.unionByName(everyone)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("uid", "rank", "id", "timestamp")
    )


def daily_level_counts(log: DataFrame) -> DataFrame:
    """Events per UTC day, level and source, each event id counted once; defaults filled.

    Copies are removed by grouping on the id with the day, level and source
    (partial aggregation first, so a busy day never lands whole in one task),
    then the small result is counted per day, level and source.
    """
    keyed = fill_defaults(log).select(utc_date(F.col("timestamp")).alias("event_date"), "level", "source", "id")
    return keyed.distinct().groupBy("event_date", "level", "source").agg(F.count(F.lit(1)).cast("bigint").alias("events"))


# ---------------------------------------------------------------- routing


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def _time_ranges(connections: DataFrame, first: str, last: str) -> DataFrame:
    """One row per time range of a connection that covers the buckets ``first`` to ``last``.

    A range of level k is 4^k buckets long and starts at a multiple of its length.
    Each connection gets the fewest ranges that fill it: long ones inside, at
    most three shorter ones of each level towards either end.
    """
    end = F.col(last) + 1
    length, longer = (F.pow(F.lit(4), F.col("_level") + up) for up in (0, 1))
    low, high = F.ceil(F.col(first) / length), F.floor(end / length)
    # Ranges of this level that a range of the next level covers.
    inner_low, inner_high = 4 * F.ceil(F.col(first) / longer), 4 * F.floor(end / longer)
    covered = (inner_low < inner_high) & (F.col("_level") < RANGE_LEVELS - 1)

    def between(a: Column, b: Column) -> Column:
        return F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<bigint>"))

    ranges = F.when(covered, F.concat(between(low, inner_low), between(inner_high, high))).otherwise(between(low, high))
    levels = connections.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(RANGE_LEVELS - 1))))
    return levels.withColumn("_range", F.explode(ranges))


def open_connection_deliveries(
    events: DataFrame,
    subscriptions: DataFrame,
    bucket_seconds: int = BUCKET_SECONDS,
    events_per_slice: int = EVENTS_PER_SLICE,
) -> DataFrame:
    """Every (event, connection) where the connection was open at the event's time
    and the event is the account's own or ownerless.

    'Open at t' (opened_at <= t < closed_at, or still open) is a range
    condition. Connections are cut into a few time ranges of fixed lengths, and
    an event looks up the one range of each length that holds its time, so it
    becomes an equi-join on account and range (no account for ownerless
    events), followed by the exact interval test. A connection open for years
    adds some forty rows. Ranges that hold more than ``events_per_slice``
    events of one account, or ownerless ones, are sliced over several tasks.
    """
    ev = events.withColumn("_bucket", _bucket(F.col("timestamp"), bucket_seconds))
    held = F.broadcast(ev.agg(F.min("_bucket").alias("_from"), F.max("_bucket").alias("_to")))
    start, end = (_bucket(F.col(c), bucket_seconds) for c in ("opened_at", "closed_at"))
    during = (
        subscriptions.select("sub_id", "uid", "opened_at", "closed_at")
        .crossJoin(held)
        .withColumns({"_from": F.greatest(start, "_from"), "_to": F.least(end, "_to")})
        .where("_from <= _to")
    )
    key = F.struct(F.col("_owner"), F.col("_level"), F.col("_range")).alias("_key")
    owners = F.array_distinct(F.array(F.col("uid"), F.lit(None).cast("bigint")))
    ranges = _time_ranges(during, "_from", "_to")
    conn = ranges.withColumn("_owner", F.explode(owners)).select("sub_id", "uid", "opened_at", "closed_at", key)

    # One row with at most RANGE_LEVELS numbers.
    levels = F.broadcast(ranges.agg(F.collect_set("_level").alias("_levels")))
    keyed = (
        ev.crossJoin(levels)
        .withColumn("_level", F.explode("_levels"))
        .withColumn("_range", F.floor(F.col("_bucket") / F.pow(F.lit(4), F.col("_level"))))
        .withColumn("_owner", F.col("owner_id").cast("bigint"))
        .select(*events.columns, key)
    )
    # At most one row per events_per_slice events and level.
    busy = F.broadcast(
        keyed.groupBy("_key")
        .agg(F.ceil(F.count(F.lit(1)) / events_per_slice).alias("_slices"))
        .where(F.col("_slices") > 1)
    )
    slices = F.coalesce("_slices", F.lit(1))
    sliced = keyed.join(busy, "_key", "left").withColumn("_slice", F.pmod(F.xxhash64("id"), slices))
    reached = conn.join(busy, "_key", "left").withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1)))
    is_open = (F.col("opened_at") <= F.col("timestamp")) & (
        F.col("closed_at").isNull() | (F.col("timestamp") < F.col("closed_at"))
    )
    return sliced.join(reached, ["_key", "_slice"]).where(is_open).select("sub_id", "uid", *events.columns)


DELIVERIES_PER_TASK = 5_000_000
"""Deliveries of ownerless events that one task writes."""


def subscriber_deliveries(events: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Every (event, subscriber) for always-connected subscribers: owned events go to
    their owner, ownerless events go to everyone. Every input row is delivered,
    copies included.

    Owned events use an equi-join on the account. Ownerless events must reach
    every subscriber, so they pair with the subscriber list; that list is
    broadcast when its size is within the session's broadcast threshold. Few
    events can make very many deliveries, so they are dealt to tasks by the
    number of deliveries, however few files they come from.
    """
    subs = subscribers.select("uid")
    owned = events.where(F.col("owner_id").isNotNull()).join(subs, F.col("owner_id") == F.col("uid"))
    shared = events.where(F.col("owner_id").isNull())
    tasks = math.ceil(shared.count() * subs.count() / DELIVERIES_PER_TASK)
    ownerless = (shared.repartition(tasks) if tasks > 1 else shared).crossJoin(subs)
    cols = ["uid"] + events.columns
    return owned.select(*cols).unionByName(ownerless.select(*cols))


# ---------------------------------------------------------------- streaming jobs


ROWS_PER_FILE = 1_000_000
"""Rows per written file and task that a busy date is sliced to."""


NO_DAY = -(2**31)
"""Day number of events without a time."""


def _day(date: Column) -> Column:
    """A date as a number, which unlike a Python date has no first or last year; never null."""
    return F.coalesce(F.unix_date(date), F.lit(NO_DAY))


def _by_date(events: DataFrame) -> tuple[DataFrame, Column, list[int]]:
    """One row per event id, clustered by UTC date and a slice of the id.

    Copies of an event share its timestamp and id, hence its date and slice,
    so one shuffle serves both the deduplication and the write. Each date gets
    ceil(rows / ``ROWS_PER_FILE``) slices from a per-date count of the batch
    (one small row per date): a quiet date is one file, a date holding a third
    of a batch is spread over many tasks. Events without a time share a null date.

    Returns the rows, the slice expression (to cluster derived rows the same
    way) and the day numbers of the batch.
    """
    dated = events.withColumn("event_date", utc_date(F.col("timestamp")))
    day = _day(F.col("event_date"))
    per_day = dated.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()
    busy = [F.lit(x) for r in per_day if r["n"] > ROWS_PER_FILE for x in (r["day"], math.ceil(r["n"] / ROWS_PER_FILE))]
    slices = F.coalesce(F.try_element_at(F.create_map(*busy), day), F.lit(1)) if busy else F.lit(1)
    slice_of = F.pmod(F.xxhash64(F.col("id")), slices).cast("int")
    rows = (
        dated.withColumn("_slice", slice_of)
        .repartition("event_date", "_slice")
        .dropDuplicates(["event_date", "_slice", "id"])
        .drop("_slice")
    )
    return rows, slice_of, [r["day"] for r in per_day]


def _new_rows(batch: DataFrame, target: str, days: list[int]) -> DataFrame:
    """Rows of ``batch`` whose ids are not yet in the date partitions of ``target`` they touch."""
    try:
        existing = batch.sparkSession.read.schema("id long, event_date date").parquet(target)
    except AnalysisException:
        return batch
    seen = existing.where(_day(F.col("event_date")).isin(days)).select("id").distinct()
    return batch.join(seen, "id", "left_anti")


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
        exc = q.exception()
        if exc is not None:
            raise exc
    return q


MAX_FILES_PER_TRIGGER = 1000
"""Default bound on the files one micro-batch reads."""


def feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The activity feed as a stream of new Parquet files, with the log's schema.

    ``source`` is a folder, a glob over folders, or ``folder/name.parquet``,
    which may be one file or a folder of files. Old modification times never
    cause a file to be skipped.
    """
    r = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(followed_path(source))


def append_events_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
):
    """Append every feed row, defaults filled, to the log table (file sink, exactly once)."""
    s = fill_defaults(feed(spark, source, max_files_per_trigger)).select(*LOG_COLUMNS)
    return _run(s.writeStream.format("parquet").outputMode("append").option("path", target), checkpoint)


def ingest_log_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
):
    """Store every event once in a log table partitioned by UTC date.

    Defaults are filled; redelivered copies are dropped within a batch and
    against earlier batches; late events keep their own timestamp.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        rows, _, days = _by_date(fill_defaults(df))
        _new_rows(rows, target, days).write.mode("append").partitionBy("event_date").parquet(target)

    s = feed(spark, source, max_files_per_trigger)
    return _run(s.writeStream.foreachBatch(batch), checkpoint)


def delivery_stream(
    spark: SparkSession,
    source: str,
    subscriptions: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
):
    """Push each event, defaults filled, to every connection allowed to see it.

    Deliveries are appended to a table partitioned by the event's UTC date; a
    redelivered event adds no rows, also after a restart.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        rows, slice_of, days = _by_date(fill_defaults(df))
        fresh = _new_rows(rows, target, days).persist()
        out = open_connection_deliveries(fresh, subscriptions)
        out.repartition("event_date", slice_of).write.mode("append").partitionBy("event_date").parquet(target)
        fresh.unpersist()

    s = feed(spark, source, max_files_per_trigger)
    return _run(s.writeStream.foreachBatch(batch), checkpoint)


def subscriber_stream(
    spark: SparkSession,
    source: DataFrame,
    subscribers: DataFrame,
    target: str,
    checkpoint: str,
):
    """Route every row of a log stream to always-connected subscribers.

    Rows are never merged. Each micro-batch overwrites its own
    ``batch_id=<n>`` folder, so a batch replayed after a crash replaces its
    earlier attempt instead of adding to it. The subscriber list is computed and
    stored once, before the first batch; its stored size also tells Spark
    whether it can be broadcast.
    """
    listed = materialize(subscribers.select("uid"))

    def batch(df: DataFrame, batch_id: int) -> None:
        out = subscriber_deliveries(df, listed)
        # 96-bit timestamps, Spark's default in Parquet, take far longer to write.
        with session_conf(df.sparkSession, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
            out.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return _run(source.writeStream.foreachBatch(batch), checkpoint)


def log_event(
    spark: SparkSession,
    log_table: str,
    message: str,
    level: str = DEFAULT_LEVEL,
    source: str = DEFAULT_SOURCE,
    owner_id: int | None = None,
) -> None:
    """Append one event, stamped now in UTC, to a log table (Parquet, partitioned by date)."""
    row = spark.range(1).select(
        (F.unix_micros(F.current_timestamp()) * 1000 + (F.rand() * 1000).cast("bigint")).alias("id"),
        F.current_timestamp().alias("timestamp"),
        F.lit(level).alias("level"),
        F.lit(source).alias("source"),
        F.lit(message).alias("message"),
        F.lit(owner_id).cast("bigint").alias("owner_id"),
    )
    row.withColumn("event_date", utc_date(F.col("timestamp"))).write.mode("append").partitionBy(
        "event_date"
    ).parquet(log_table)
