"""Text tables as a CSV load sees them: missing tokens and column type inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprobe.session import collect_one
from tabprobe.functions import col, fields, is_text_type

# Text a CSV load reads as missing, matched exactly (case-sensitive, untrimmed).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def token_to_null(c):
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def missing_tokens_to_null(df: DataFrame) -> DataFrame:
    """Every text value equal to a missing token becomes NULL; other values stay."""
    return df.select(
        *[
            token_to_null(col(f.name)).alias(f.name) if is_text_type(f.dataType) else col(f.name)
            for f in df.schema.fields
        ]
    )


def _kind_aggs(i: int, c):
    present = c.isNotNull()
    is_int = c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()
    is_dec = c.rlike(DECIMAL_PATTERN)
    return [
        F.count_if(present).alias(f"p{i}"),
        F.count_if(present & ~is_dec).alias(f"nn{i}"),
        F.count_if(present & ~is_int).alias(f"ni{i}"),
        F.count_if(present & ~c.rlike(INTEGER_PATTERN)).alias(f"nd{i}"),
    ]


def infer_column_types(df: DataFrame, tokens_done: bool = False) -> DataFrame:
    """Choose bigint, double or string for every text column in one scan.

    bigint when every present value is a signed run of digits that fits in 64
    bits; double when every present value is a decimal number and at least one
    is not a run of digits; string otherwise. A column without present values is double.
    """
    rows = _infer(df if tokens_done else missing_tokens_to_null(df))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, ordinal int, inferred_type string, present bigint, non_numeric bigint"
    )


def _infer(df: DataFrame) -> list[tuple]:
    text = [(i, f.name) for i, f in fields(df) if is_text_type(f.dataType)]
    aggs = [a for i, n in text for a in _kind_aggs(i, col(n))]
    r = collect_one(df.agg(*aggs)) if aggs else None
    out = []
    for i, f in fields(df):
        if not is_text_type(f.dataType):
            out.append((f.name, i, f.dataType.simpleString(), None, None))
            continue
        present, non_num, non_int = r[f"p{i}"], r[f"nn{i}"], r[f"ni{i}"]
        if present == 0:
            kind = "double"
        elif non_int == 0:
            kind = "bigint"
        elif non_num == 0 and r[f"nd{i}"] > 0:
            kind = "double"
        else:
            kind = "string"
        out.append((f.name, i, kind, present, non_num))
    return out


def typed_load(df: DataFrame) -> DataFrame:
    """Tokens to NULL, then each text column cast to its inferred type."""
    base = missing_tokens_to_null(df)
    kinds = {name: kind for name, _, kind, _, _ in _infer(base)}
    out = []
    for f in base.schema.fields:
        k = kinds[f.name]
        if is_text_type(f.dataType) and k != "string":
            out.append(col(f.name).try_cast(k).alias(f.name))
        else:
            out.append(col(f.name))
    return base.select(*out)
