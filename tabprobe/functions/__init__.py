"""Column expressions and schema helpers shared by every operator.

All helpers build JVM-side Spark expressions; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INF = float("inf")


# ---------------------------------------------------------------- names


def quote(name: str) -> str:
    """Quote a column name so dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference that never reads dots as struct access."""
    return F.col(quote(name))


def is_id(name: str) -> bool:
    """Only a column named exactly ``id``, in any letter case, is an identifier."""
    return name.lower() == "id"


# ---------------------------------------------------------------- types


def is_numeric_type(dt: T.DataType) -> bool:
    """Integer, decimal and floating types are numeric; boolean is not."""
    return isinstance(dt, T.NumericType)


def is_floating_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def is_text_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def type_name(dt: T.DataType) -> str:
    """Spark's SQL name of a type: bigint, double, string, timestamp_ntz, ..."""
    return dt.simpleString()


def fields(df: DataFrame) -> list[tuple[int, T.StructField]]:
    """Schema fields with their 1-based ordinal."""
    return list(enumerate(df.schema.fields, start=1))


def numeric_columns(df: DataFrame, exclude_id: bool = True) -> list[tuple[str, int]]:
    """(name, ordinal) of numeric columns in table order, optionally without ``id``."""
    return [
        (f.name, i)
        for i, f in fields(df)
        if is_numeric_type(f.dataType) and not (exclude_id and is_id(f.name))
    ]


def text_columns(df: DataFrame, exclude_id: bool = True) -> list[tuple[str, int]]:
    return [
        (f.name, i)
        for i, f in fields(df)
        if is_text_type(f.dataType) and not (exclude_id and is_id(f.name))
    ]


def field_type(df: DataFrame, name: str) -> T.DataType | None:
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    return None


# ---------------------------------------------------------------- values


def finite(name: str, dt: T.DataType) -> Column:
    """The value as double when it is finite, else NULL (NaN and both infinities)."""
    c = col(name)
    if is_floating_type(dt):
        d = c.cast("double")
        return F.when(~F.isnan(d) & (F.abs(d) != F.lit(INF)), d)
    return c.cast("double")


def is_missing(name: str, dt: T.DataType) -> Column:
    """NULL, or NaN in a floating column. Infinities are present values."""
    c = col(name)
    if is_floating_type(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def round_even(c: Column, digits: int = 2) -> Column:
    """Round half to even on the scaled value, as NumPy does; ``+ 0.0`` drops -0.0."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def py_round_even(x: float | None, digits: int = 2) -> float | None:
    """Driver-side twin of :func:`round_even` for schema-sized results."""
    if x is None:
        return None
    scale = float(10**digits)
    return round(x * scale) / scale + 0.0


def one_decimal_label(x: float) -> str:
    """Edge label: rounded half to even to one decimal and written with one decimal."""
    return "%.1f" % py_round_even(x, 1)
