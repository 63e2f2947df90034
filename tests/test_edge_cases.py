"""Damaged files, unusual numbers and clock changes; all contents are made up for the tests."""

import datetime
import os
import zipfile
from io import BytesIO

import pandas as pd

from tabprobe.operators import repair
from tabprobe.operators.stats import _bin_index, histogram_edges
from tabprobe.sources.export import json_safe_records
from tabprobe.streaming.eventlog import LOG_SCHEMA, append_events_stream


def damaged_workbook() -> bytes:
    out = BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/worksheets/sheet1.xml", "<sheetData>" + "<row/>" * 500 + "</sheetData>")
    data = bytearray(out.getvalue())
    data[60:90] = bytes(30)
    return bytes(data)


def test_bins_of_narrow_ranges(spark):
    for values, bins in (([1e16, 1e16 + 2], None), ([0.0, 5e-324], None), ([1e18, 1e18 + 512, 1e18 + 1024], None)):
        edges = histogram_edges(min(values), max(values))
        bins = [sum(e <= v for e in edges[1:-1]) for v in values]
        df = spark.createDataFrame([(v,) for v in values], "x double")
        assert [r[0] for r in df.select(_bin_index(df.x, edges)).collect()] == bins


def test_unknown_columns_are_skipped_and_no_rounds_only_score(spark):
    df = spark.createDataFrame([(float(i), None if i % 2 else 1.0) for i in range(20)], "a double, b double")
    asked = [repair.Action("fill_missing", "missing", "nonsense")]
    assert repair.apply_recommendations(df, asked, finalize=False).collect() == df.collect()
    result = repair.repair_until_healthy(df, max_rounds=0)
    assert [(r.round, r.stop) for r in result.rounds.collect()] == [(0, True)] and result.table.collect() == df.collect()


def test_local_times_do_not_pass_through_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' t, timestamp_ntz'2024-03-10 02:30:00.0125' u")
        assert json_safe_records(df).collect()[0][0] == '{"t":"2024-03-10T02:30:00","u":"2024-03-10T02:30:00.012500"}'
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_log_files_with_old_times_are_read_after_a_restart(spark, tmp_path):
    source, target, state = (str(tmp_path / x) for x in ("in", "out", "state"))
    now = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    for i, age in ((1, 0), (2, 30), (3, 0)):
        spark.createDataFrame([(i, now, "INFO", "USER", "m", 1)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for name in os.listdir(source):
            path = os.path.join(source, name)
            if age and os.path.getmtime(path) == max(os.path.getmtime(os.path.join(source, n)) for n in os.listdir(source) if n.endswith(".parquet")):
                os.utime(path, (os.path.getmtime(path) - age * 86400,) * 2)
        append_events_stream(spark, source, target, state)
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [1, 2, 3]
