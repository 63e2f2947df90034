"""Row handling that the text operators share."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprobe.session import materialize


#: Spark's setting for the rows that Python gets at once, its default, and one that suits long texts.
BATCH_ROWS, DEFAULT_ROWS, TEXT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"


def text_batches(df: DataFrame) -> DataFrame:
    """``df``, after lowering the session's rows per batch for Python, unless the user has chosen a number."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_ROWS, DEFAULT_ROWS) == DEFAULT_ROWS:
        conf.set(BATCH_ROWS, TEXT_ROWS)
    return df


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id as a long and the text, a null text as an empty one; other columns are left out."""
    return text_batches(docs).select(
        docs[id_col].cast("long").alias("doc_id"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
    )


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, column: str = "row") -> DataFrame:
    """A stored copy of ``df`` with a number that tells apart rows repeating an id, or without one.

    The numbers are written down before use, so a task that runs again after a
    lost executor reads the same ones.
    """
    return materialize(text_batches(df).withColumn(column, F.monotonically_increasing_id()))


#: Row numbers up to this size are sent to every task; more are matched by a shuffle.
SENT_ROWS = 1_000_000
ROWS_PER_FILE = 1 << 40


def numbered_in_place(df: DataFrame, column: str) -> DataFrame:
    """Like :func:`numbered`, but without a copy if ``df`` reads a stored table as it is.

    A row's number is then its file's and its place there, which no lost executor
    and no other split of the files changes. ``df`` may choose and filter rows and
    columns of the table, not multiply its rows.
    """
    file, at = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    try:
        names = [r[0] for r in df.select(file).distinct().collect()]
        placed = df.withColumns({"__file": file, "__at": at})
    except AnalysisException:
        return numbered(df, column)
    if not names:
        return df.withColumn(column, F.lit(0).cast("long"))
    numbers = df.sparkSession.createDataFrame(list(enumerate(sorted(names))), "__number long, __file string")
    placed = placed.join(F.broadcast(numbers), "__file")
    row = (F.col("__number") * ROWS_PER_FILE + F.col("__at")).alias(column)
    return text_batches(placed).select(*(F.col(f"`{c}`") for c in df.columns), row)


def without_rows(df: DataFrame, gone: DataFrame, column: str) -> DataFrame:
    """``df`` without the rows whose number in ``column`` is in ``gone``; texts are not shuffled for few of them."""
    gone = materialize(gone.select(column).distinct())
    return df.join(F.broadcast(gone) if gone.count() <= SENT_ROWS else gone, column, "left_anti").drop(column)
