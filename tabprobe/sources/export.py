"""Sinks: write a table to a new location safely, and export JSON-safe records."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.functions import col, finite, is_floating_type


class OverlappingPathError(ValueError):
    """The output location equals, lies inside, or contains an input location."""


def _norm(path: str) -> str:
    u = urlparse(path)
    p = u.path if u.scheme else path
    p = os.path.normpath(p)
    return f"{u.scheme}://{u.netloc}{p}" if u.scheme and u.scheme != "file" else p


def _input_roots(df: DataFrame) -> list[str]:
    roots = set()
    for f in df.inputFiles():
        roots.add(os.path.dirname(_norm(f)))
    return sorted(roots)


def check_output_path(output: str, inputs: list[str]) -> None:
    """Refuse an output that equals, is inside, or contains any input location."""
    out = _norm(output)
    for i in inputs:
        src = _norm(i)
        if out == src or out.startswith(src.rstrip("/") + "/") or src.startswith(out.rstrip("/") + "/"):
            raise OverlappingPathError(f"output {output!r} overlaps input {i!r}; nothing was written")


def write_table(
    df: DataFrame,
    output: str,
    inputs: list[str] | None = None,
    csv_output: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet to a new ``output`` and return the table read back.

    The output must not overlap the inputs (given, or the files behind ``df``):
    overwriting a location Spark is still reading from loses the input. An
    optional CSV copy has a header, no index and keeps leading and trailing
    spaces.
    """
    srcs = list(inputs or []) + _input_roots(df)
    check_output_path(output, srcs)
    if csv_output:
        check_output_path(csv_output, srcs)
    df.write.mode("errorifexists").parquet(output)
    if csv_output:
        (
            df.write.mode("errorifexists")
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .csv(csv_output)
        )
    return df.sparkSession.read.parquet(output)


def _json_value(f: T.StructField):
    c = col(f.name)
    if is_floating_type(f.dataType):
        return finite(f.name, f.dataType)
    if isinstance(f.dataType, T.TimestampNTZType):
        # Formatting functions would move it through the session's time zone.
        text = c.cast("string")
        base = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
        return F.when(F.length(text) > 19, F.concat(base, F.rpad(F.substring(text, 20, 7), 7, "0"))).otherwise(base)
    if isinstance(f.dataType, T.TimestampType):
        base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        frac = F.date_format(c, "SSSSSS")
        return F.when(frac != "000000", F.concat(base, F.lit("."), frac)).otherwise(base)
    if isinstance(f.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c


def json_safe_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, every column kept in order.

    NaN and infinities become null; timestamps become ISO text with
    microseconds when they are not zero.
    """
    fields = df.schema.fields
    record = F.to_json(
        F.struct(*[_json_value(f).alias(f.name) for f in fields]), {"ignoreNullFields": "false"}
    )
    return df.select(record.alias("record"))
