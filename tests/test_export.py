import datetime as dt
import json
import math
import os

import pytest

from tabprobe.operators import cleaning
from tabprobe.sources import export


def test_write_refuses_overlap_and_round_trips(spark, scratch):
    base = os.path.join(scratch, "export")
    rows = [(1, " padded ", 2.5, dt.datetime(2020, 1, 1, 0, 0, 0, 123456)), (1, " padded ", 2.5, dt.datetime(2020, 1, 1, 0, 0, 0, 123456)),
            (2, "", None, None), (3, "Zoë, \"q\"", float("inf"), dt.datetime(2021, 5, 5))]
    spark.createDataFrame(rows, "id bigint, s string, v double, t timestamp_ntz").write.parquet(f"{base}/in")
    src = spark.read.parquet(f"{base}/in")
    table = cleaning.clean(src).table
    for bad in (f"{base}/in", f"{base}/in/inner", base):
        with pytest.raises(export.OverlappingPathError):
            export.write_table(table, bad, inputs=[f"{base}/in"])
    assert not os.path.exists(f"{base}/in/inner")
    back = export.write_table(table, f"{base}/out", inputs=[f"{base}/in"], csv_output=f"{base}/csv")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in table.schema]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)
    assert spark.read.parquet(f"{base}/in").count() == 4
    csv_text = "".join(open(os.path.join(f"{base}/csv", f)).read() for f in os.listdir(f"{base}/csv") if f.endswith(".csv"))
    assert " padded " in csv_text and csv_text.startswith("id,s,v,t")


def test_json_safe_records(spark):
    rows = [(1, float("nan"), float("inf"), "a \"q\" é", dt.datetime(2020, 1, 2, 3, 4, 5, 6)), (2, 1.5, None, None, dt.datetime(2020, 1, 2))]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, s string, t timestamp_ntz")
    recs = [json.loads(r.record) for r in export.json_safe_records(df).collect()]
    assert recs[0] == {"id": 1, "a": None, "b": None, "s": "a \"q\" é", "t": "2020-01-02T03:04:05.000006"}
    assert recs[1] == {"id": 2, "a": 1.5, "b": None, "s": None, "t": "2020-01-02T00:00:00"}
    assert list(recs[0]) == ["id", "a", "b", "s", "t"]
    assert not any(isinstance(v, float) and math.isnan(v) for v in recs[0].values())
