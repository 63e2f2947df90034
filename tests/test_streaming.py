import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from tabprobe.plans import activity
from tabprobe.streaming import eventlog

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# made-up log rows for the test: ids, times, levels, owners
BATCH_1 = [
    (1, ts(0), None, "USER", "hello", 10),
    (2, ts(1), "ERROR", None, "boom", None),
    (2, ts(1), "ERROR", None, "boom", None),  # redelivered in the same file
]
BATCH_2 = [
    (3, ts(-60 * 24 * 2), "INFO", "ENGINE", "late by two days", 10),  # late row
    (1, ts(0), None, "USER", "hello", 10),  # redelivered in a later file
    (4, ts(90), "WARNING", "DATASET", "after close", 20),
]
SUBS = [
    (100, 10, ts(-1), ts(30)),
    (101, 10, ts(-1), None),  # second tab, still open
    (102, 20, ts(-5), ts(1)),  # closed when event 2 arrives
    (103, 30, ts(-3000), ts(-2000)),
]


def write_feed(spark, folder, name, rows):
    spark.createDataFrame(rows, eventlog.LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    base = os.path.join(scratch, "ingest")
    feed = f"{base}/feed"
    write_feed(spark, feed, "part1", BATCH_1)
    eventlog.ingest_log_stream(spark, f"{feed}/*", f"{base}/log", f"{base}/ckpt")
    first = spark.read.parquet(f"{base}/log")
    assert first.count() == 2
    write_feed(spark, feed, "part2", BATCH_2)
    eventlog.ingest_log_stream(spark, f"{feed}/*", f"{base}/log", f"{base}/ckpt")
    eventlog.ingest_log_stream(spark, f"{feed}/*", f"{base}/log", f"{base}/ckpt")  # nothing new
    got = {r.id: r for r in spark.read.parquet(f"{base}/log").collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1].level == "INFO" and got[2].source == "SYSTEM" and got[3].level == "INFO"
    assert str(got[3].event_date) == "2025-12-30"


def expected_deliveries():
    events = {r[0]: r for r in BATCH_1 + BATCH_2}
    out = set()
    for eid, t, *_rest in events.values():
        owner = events[eid][5]
        for sub, uid, opened, closed in SUBS:
            if opened <= t and (closed is None or t < closed) and (owner is None or owner == uid):
                out.add((eid, sub))
    return out


def test_deliveries_match_brute_force_and_survive_restart(spark, scratch):
    base = os.path.join(scratch, "deliver")
    subs = spark.createDataFrame(SUBS, "sub_id bigint, uid bigint, opened_at timestamp, closed_at timestamp")
    write_feed(spark, f"{base}/feed", "part1", BATCH_1)
    eventlog.delivery_stream(spark, f"{base}/feed/*", subs, f"{base}/out", f"{base}/ckpt")
    write_feed(spark, f"{base}/feed", "part2", BATCH_2)
    eventlog.delivery_stream(spark, f"{base}/feed/*", subs, f"{base}/out", f"{base}/ckpt")
    rows = spark.read.parquet(f"{base}/out").collect()
    assert {(r.id, r.sub_id) for r in rows} == expected_deliveries()
    assert len(rows) == len(expected_deliveries())
    assert {r.level for r in rows if r.id == 1} == {"INFO"}


def test_subscriber_routing_keeps_copies(spark, scratch):
    base = os.path.join(scratch, "subscribers")
    write_feed(spark, f"{base}/feed", "part1", BATCH_1)
    subs = spark.createDataFrame([(10,), (20,)], "uid bigint")
    feed = eventlog.feed(spark, f"{base}/feed/*")
    eventlog.subscriber_stream(spark, feed, subs, f"{base}/out", f"{base}/ckpt")
    got = sorted((r.id, r.uid) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [(1, 10), (2, 10), (2, 10), (2, 20), (2, 20)]


def test_deliveries_to_all_subscribers_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(eventlog, "DELIVERIES_PER_TASK", 25)
    events = spark.createDataFrame([(i, None) for i in range(20)] + [(20, 3)], "id bigint, owner_id bigint").coalesce(1)
    out = eventlog.subscriber_deliveries(events, spark.range(5).withColumnRenamed("id", "uid"))
    rows = out.where("owner_id is null").select("id", "uid", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.id, r.uid) for r in rows) == [(i, u) for i in range(20) for u in range(5)]
    assert len({r.task for r in rows}) > 1 and out.count() == 101


@pytest.mark.parametrize(
    "job, rows",
    [
        (activity.append_events, 6),
        (activity.live_log_delivery, 4),
        (activity.live_log_level_filter, 2),
        (activity.log_stream_ingest, 4),
        (activity.route_events, 4),
    ],
)
def test_jobs_follow_a_log_kept_as_a_folder(spark, scratch, job, rows):
    base = os.path.join(scratch, f"folder-{job.__name__}")
    spark.createDataFrame(BATCH_1 + BATCH_2, eventlog.LOG_SCHEMA).repartition(3).write.parquet(f"{base}/activity_log.parquet")
    spark.createDataFrame(SUBS, "sub_id bigint, uid bigint, opened_at timestamp, closed_at timestamp").write.parquet(f"{base}/subscriptions.parquet")
    assert job(spark, base).count() == rows


@pytest.mark.parametrize(
    "job, rows",
    [
        (activity.live_log_delivery, 5),
        (activity.live_log_level_filter, 2),
        (activity.log_stream_ingest, 4),
        (activity.route_events, 5),
    ],
)
def test_jobs_take_events_without_a_time_or_from_a_far_year(spark, scratch, job, rows):
    base = os.path.join(scratch, f"odd-times-{job.__name__}")
    log = spark.createDataFrame(BATCH_1 + [(7, None, "INFO", "USER", "no time", 10)] * 2 + [(8, ts(0), "INFO", "USER", "year 12000", 10)], eventlog.LOG_SCHEMA)
    far = F.when(F.col("id") == 8, F.timestamp_micros(F.lit(316_500_000_000_000_000))).otherwise(F.col("timestamp"))
    log.withColumn("timestamp", far).write.parquet(f"{base}/activity_log.parquet")
    spark.createDataFrame(SUBS, "sub_id bigint, uid bigint, opened_at timestamp, closed_at timestamp").write.parquet(f"{base}/subscriptions.parquet")
    assert job(spark, base).count() == rows


def test_a_redelivered_event_without_a_time_is_stored_once(spark, scratch):
    base = os.path.join(scratch, "no-time")
    for part in ("part1", "part2"):
        write_feed(spark, f"{base}/feed", part, [(7, None, "INFO", "USER", "no time", 10)])
        eventlog.ingest_log_stream(spark, f"{base}/feed/*", f"{base}/log", f"{base}/ckpt")
    assert eventlog.read_log(spark, f"{base}/log").count() == 1


def test_log_page_with_copies(spark):
    rows = [(i, ts(i), "INFO", "USER", "m", 10 if i % 2 else None) for i in range(1, 30)]
    rows += [rows[-1]] * 5  # copies of the newest event
    log = spark.createDataFrame(rows, eventlog.LOG_SCHEMA)
    page = eventlog.log_page(log, 10, skip=2, limit=5).collect()
    assert [r.rank for r in page] == [3, 4, 5, 6, 7]
    assert [r.id for r in page] == [27, 26, 25, 24, 23]
    latest = eventlog.latest_events_per_owner(log, spark.createDataFrame([(1, 10, ts(0), None)], "sub_id bigint, uid bigint, opened_at timestamp, closed_at timestamp"), 3)
    assert [(r.rank, r.id) for r in latest.orderBy("rank").collect()] == [(1, 29), (2, 28), (3, 27)]


def test_an_old_event_beside_a_new_one_reaches_the_connections_open_then(spark):
    events = spark.sql(
        "select * from values (1L, timestamp'1971-01-01 10:30:00', 7L), (2L, timestamp'2026-01-01 10:30:00', 7L), "
        "(3L, timestamp'2026-01-01 10:45:00', null) as e(id, timestamp, owner_id)"
    )
    connections = spark.sql(
        "select * from values (1L, 7L, timestamp'1970-06-01 00:00:00', null), (2L, 8L, timestamp'2026-01-01 10:40:00', null), "
        "(3L, 7L, timestamp'2026-01-01 10:00:00', timestamp'2026-01-01 10:45:00') as c(sub_id, uid, opened_at, closed_at)"
    )
    found = eventlog.open_connection_deliveries(events, connections)
    assert sorted((r.sub_id, r.id) for r in found.collect()) == [(1, 1), (1, 2), (1, 3), (2, 3), (3, 2)]
    assert eventlog.open_connection_deliveries(events.limit(0), connections).count() == 0


def test_deliveries_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    hours = [0.2, 3, 50, 900, 20000, 150000]
    events = [(i, ts(60 * rng.choice([-1, 1]) * rng.random() * rng.choice(hours)), rng.choice([None, 1, 2])) for i in range(300)]
    connections = []
    for i in range(120):
        opened = ts(60 * rng.choice([-1, 1]) * rng.random() * rng.choice(hours))
        closed = opened + dt.timedelta(hours=rng.random() * rng.choice(hours)) if rng.random() < 0.8 else None
        connections.append((i, rng.choice([1, 2, 3, None]), opened, closed))
    connections += [(200, 1, events[0][1], events[0][1]), (201, 1, ts(5), ts(-5)), (202, 1, None, None)]
    want = sorted(
        (sub, e)
        for e, t, owner in events
        for sub, uid, opened, closed in connections
        if opened and opened <= t and (closed is None or t < closed) and (owner is None or owner == uid)
    )
    ev = spark.createDataFrame(events, "id bigint, timestamp timestamp, owner_id bigint")
    conn = spark.createDataFrame(connections, "sub_id bigint, uid bigint, opened_at timestamp, closed_at timestamp")
    for per_slice in (7, 1000):
        found = eventlog.open_connection_deliveries(ev, conn, events_per_slice=per_slice)
        assert sorted((r.sub_id, r.id) for r in found.collect()) == want


def test_a_connection_open_for_years_is_few_ranges_that_fill_it_once(spark):
    bounds = [(1, 5, 5), (2, 3, 175_000), (3, -70_001, 13), (4, 0, 4**9 - 1)]
    ranges = eventlog._time_ranges(spark.createDataFrame(bounds, "id int, a bigint, b bigint"), "a", "b").collect()
    for i, a, b in bounds:
        spans = sorted((r._range * 4**r._level, (r._range + 1) * 4**r._level) for r in ranges if r.id == i)
        assert len(spans) <= 60 and spans[0][0] == a and spans[-1][1] == b + 1
        assert all(x[1] == y[0] for x, y in zip(spans, spans[1:]))


def test_a_page_leaves_old_dates_unread(spark, scratch):
    path = os.path.join(scratch, "dated-log")
    rows = [(i, ts(-i * 360), "INFO", "USER", "m", 10 if i % 2 else None) for i in range(80)]
    log = spark.createDataFrame(rows, eventlog.LOG_SCHEMA).withColumn("event_date", eventlog.utc_date(F.col("timestamp")))
    log.coalesce(1).write.partitionBy("event_date").parquet(path)
    whole = eventlog.log_page(eventlog.read_log(spark, path), 10, skip=60, limit=100).collect()
    assert [r.id for r in whole] == list(range(60, 80))
    for name in glob.glob(f"{path}/event_date=2025-12-1*/*.parquet"):
        with open(name, "wb") as f:
            f.write(b"damaged on purpose for this test: reading it fails")
        os.remove(os.path.join(os.path.dirname(name), f".{os.path.basename(name)}.crc"))
    damaged = eventlog.read_log(spark, path)
    page = eventlog.log_page(damaged, 10, skip=2, limit=8).collect()
    assert [(r.rank, r.id) for r in page] == [(i + 1, i) for i in range(2, 10)]
    with pytest.raises(Exception):
        eventlog.log_page(damaged, 10, limit=100).collect()
