"""How a cleaning or repair changed each column of a table."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from tabprobe.functions import is_id, is_numeric_type
from tabprobe.operators.quality import analyze
from tabprobe.operators.stats import profile_table

MEASURES = ("missing", "mean", "median", "issues")


def _measures(df: DataFrame) -> dict[str, tuple]:
    """Missing cells, mean, median and number of findings of every column, by its name."""
    table = profile_table(df, quantiles=(0.5,))
    numbers = {s.name: s for s in table.numeric}
    issues = Counter(r["column_name"] for r in analyze(df).insights().select("column_name").collect())
    out = {}
    for name, _, kind in table.columns:
        s = numbers.get(name)
        scored = is_numeric_type(kind) and not is_id(name)
        out[name] = (table.missing[name], s and s.mean, s and s.median, issues[name] if scored else None)
    return out


def column_drift(before: DataFrame, changed: dict[str, DataFrame]) -> DataFrame:
    """One row per change and column of ``before``: its measures there and in the changed table.

    ``changed`` names the tables made from ``before``. Mean and median are over finite
    values. A column that a change removed has ``kept`` false and no later measures.
    """
    old, rows = _measures(before), []
    for change, table in changed.items():
        new = _measures(table)
        for ordinal, (name, was) in enumerate(old.items(), start=1):
            now = new.get(name, (None,) * len(MEASURES))
            rows.append((change, name, ordinal, name in new, *(x for pair in zip(was, now) for x in pair)))
    kinds = dict(zip(MEASURES, ("long", "double", "double", "int")))
    pairs = ", ".join(f"{m}_before {k}, {m}_after {k}" for m, k in kinds.items())
    return before.sparkSession.createDataFrame(rows, f"change string, column_name string, ordinal int, kept boolean, {pairs}")
