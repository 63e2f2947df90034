"""Landing area: classify, route and load uploaded files as Spark tables.

The landing area is a table of files shaped like Spark's ``binaryFile``
source (path, modification time, length, content) plus a ``file_id`` and an
``owner_id``. Format detection and reader routing are Spark expressions;
decoding runs the small per-file decoders of :mod:`tabprobe.sources.decoders`
inside ``mapInPandas``, parallel across files. Every loaded table lands in
one long "cells" table keyed by ``file_id``, so later steps (profiling,
scoring, writing working copies) are ordinary grouped Spark jobs however many
files there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprobe.session import followed_path, materialize, session_conf
from tabprobe.sources import decoders

FILES_PER_BATCH = "64"
"""Files per Arrow batch sent to the decoders; a row holds a whole file's bytes."""


def decoded(routed: DataFrame, fallback_lines: bool = True) -> DataFrame:
    """:func:`decode`, run now with small Arrow batches, and stored for reuse."""
    with session_conf(routed.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": FILES_PER_BATCH}):
        return materialize(decode(routed, fallback_lines))


ACCEPTED = ("csv", "xlsx", "xls", "json", "log", "txt")
TABLE_FORMATS = ("csv", "json", "xlsx")

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("owner_id", T.LongType()),
    ]
)

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("reader", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("row_no", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("column_ordinal", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def extension(path: Column) -> Column:
    """Text after the last dot of the file name, lower-cased ('' when there is none)."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def sniffed_format(content: Column) -> Column:
    """xlsx, json or csv from the first 20 bytes, leading white space skipped.

    Works on the hex text of the bytes: white space is stripped two hex digits
    at a time, then the ZIP signature or an opening brace decides.
    """
    head = F.hex(F.substring(content, 1, 20))
    rest = F.regexp_replace(head, r"^(?:(?:20|09|0D|0A|0B|0C))+", "")
    return (
        F.when(rest.startswith("504B0304"), "xlsx")
        .when(rest.startswith("7B") | rest.startswith("5B"), "json")
        .otherwise("csv")
    )


def detect_format(files: DataFrame) -> DataFrame:
    """file_id, path and the format the leading bytes call for; the extension plays no part."""
    return files.select("file_id", "path", sniffed_format(F.col("content")).alias("format"))


def route(files: DataFrame) -> DataFrame:
    """Add extension, the reader to use, and the status of files that will not be read."""
    ext = extension(F.col("path"))
    fmt = sniffed_format(F.col("content"))
    reader = (
        F.when(~ext.isin(*ACCEPTED) | (ext == "xls"), F.lit(None).cast("string"))
        .when(ext.isin("log", "txt"), "lines")
        .otherwise(fmt)
    )
    status = (
        F.when(~ext.isin(*ACCEPTED), "rejected").when(ext == "xls", "unsupported").otherwise(F.lit(None).cast("string"))
    )
    return files.withColumns({"extension": ext, "reader": reader, "pre_status": status})


def decode(routed: DataFrame, fallback_lines: bool = True) -> DataFrame:
    """Run each routed file through its reader: one ``file`` row per file plus its ``cell`` rows.

    Files are spread over at least ``defaultParallelism`` partitions first, so
    a landing table stored in few large row groups still decodes in parallel.
    Content is shipped to Python only for files that will be read.
    """
    spark = routed.sparkSession
    src = routed.select(
        "file_id",
        "reader",
        "pre_status",
        F.when(F.col("reader").isNotNull(), F.col("content")).alias("content"),
    )
    parallel = spark.sparkContext.defaultParallelism
    if src.rdd.getNumPartitions() < parallel:
        src = src.repartition(parallel)
    # executors get the decoders with the task, so nothing has to be installed there
    cloudpickle.register_pickle_by_value(decoders)
    return src.mapInPandas(lambda it: decoders.decode_batches(it, fallback_lines), DECODED_SCHEMA)


@dataclass
class Landing:
    """Per-file status and the long table of loaded cells."""

    files: DataFrame
    status: DataFrame
    cells: DataFrame


def load(files: DataFrame) -> Landing:
    """Route and decode every file once; status and cells share one stored decode."""
    routed = route(files)
    stored = decoded(routed)
    meta = routed.select("file_id", "path", "extension", "owner_id", "length", "modification_time")
    status = meta.join(
        stored.where(F.col("kind") == "file").select("file_id", "reader", "status", "rows", "columns", "column_names"),
        "file_id",
        "left",
    )
    cells = stored.where(F.col("kind") != "file").select(
        "file_id",
        "reader",
        "row_no",
        "row_key",
        "column_ordinal",
        "column_name",
        "value",
        (F.col("kind") == "date").alias("is_date"),
    )
    return Landing(routed, status, cells)


def read_cells(files: DataFrame, fmt: str) -> DataFrame:
    """Cells of the files with a csv, json or xlsx extension whose bytes say ``fmt``.

    No fallback: a CSV with a row longer than its header gives no rows here.
    """
    chosen = files.withColumn("extension", extension(F.col("path"))).where(
        F.col("extension").isin(*TABLE_FORMATS) & (sniffed_format(F.col("content")) == fmt)
    )
    routed = chosen.withColumns({"reader": F.lit(fmt), "pre_status": F.lit(None).cast("string")})
    return decoded(routed, fallback_lines=False).where(F.col("kind") != "file")


def read_lines(files: DataFrame, extensions: tuple[str, ...] = ("log", "txt")) -> DataFrame:
    """Cells of headerless text files: one ``Log Entry`` per non-blank line, kept whole."""
    chosen = files.withColumn("extension", extension(F.col("path"))).where(F.col("extension").isin(*extensions))
    routed = chosen.withColumns({"reader": F.lit("lines"), "pre_status": F.lit(None).cast("string")})
    return decoded(routed, fallback_lines=False).where(F.col("kind") != "file")


def landing_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def landing_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table read as a stream of newly added Parquet files.

    ``source`` is a folder, a glob over folders, or ``folder/name.parquet``, which may
    be one file or a folder of files. Old modification times never cause a file to be skipped.
    """
    r = spark.readStream.schema(LANDING_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(followed_path(source))


BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _from_binary_files(listing: DataFrame) -> DataFrame:
    """A ``binaryFile`` listing shaped like the landing table.

    ``file_id`` is a hash of path and modification time, so a re-upload to the
    same path is a new file; ``owner_id`` comes from a ``/u<digits>/`` folder in
    the path when there is one.
    """
    return listing.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
        F.regexp_extract("path", r"/u([0-9]+)/", 1).try_cast("bigint").alias("owner_id"),
    )


def landing_directory(spark: SparkSession, path: str) -> DataFrame:
    """Every file under a landing folder, read with Spark's ``binaryFile`` source.

    Spark's file sources skip zero-length files, so an empty upload does not
    appear here; a landing table built from a storage listing reports it (as
    a failed load).
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return _from_binary_files(listing)


def landing_directory_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """New files arriving under a landing folder, as a stream; old modification times are not skipped."""
    r = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return _from_binary_files(r.load(path))
