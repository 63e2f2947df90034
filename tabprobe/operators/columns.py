"""Column selection by type class, identifier exclusion and finite masking."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabprobe.functions import col, finite, is_floating_type, is_id, is_numeric_type, is_text_type

TYPE_CLASSES = ("numeric", "categorical", "non_numeric")


def select_by_type(df: DataFrame, type_class: str = "numeric") -> DataFrame:
    """Keep numeric, categorical (text) or non-numeric columns, in table order."""
    if type_class == "numeric":
        keep = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    elif type_class == "categorical":
        keep = [f.name for f in df.schema.fields if is_text_type(f.dataType)]
    elif type_class == "non_numeric":
        keep = [f.name for f in df.schema.fields if not is_numeric_type(f.dataType)]
    else:
        raise ValueError(f"unknown type class {type_class!r}; use one of {TYPE_CLASSES}")
    return df.select(*[col(n) for n in keep])


def exclude_id(df: DataFrame) -> DataFrame:
    """Drop every column named exactly ``id`` in any letter case."""
    return df.select(*[col(f.name) for f in df.schema.fields if not is_id(f.name)])


def finite_only(df: DataFrame) -> DataFrame:
    """NaN and both infinities become NULL in floating columns; rows and types stay."""
    return df.select(
        *[
            finite(f.name, f.dataType).cast(f.dataType).alias(f.name) if is_floating_type(f.dataType) else col(f.name)
            for f in df.schema.fields
        ]
    )
