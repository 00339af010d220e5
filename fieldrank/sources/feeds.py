"""Readers for the raw feeds.

A feed is a Parquet file or folder named after the table inside one input
folder. Readers apply the declared schema, so Parquet column pruning and
filter pushdown reach the scan, and types never drift with the data.
"""

from __future__ import annotations

import csv
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldrank.sources import schemas

#: Session setting that names the format of the feeds: parquet (default) or csv.
FORMAT_CONF = "spark.fieldrank.format"
#: What the CSV reader takes an empty field for; no text holds it, so that empty text in quotes stays text.
NULL_FIELD = "\x01null\x01"


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Batch read of one feed with its declared schema (Parquet, or CSV with a header).

    Without ``fmt`` the session's ``spark.fieldrank.format`` decides.
    """
    fmt = fmt or spark.conf.get(FORMAT_CONF, "parquet")
    if fmt == "csv":
        return read_csv_feed(spark, f"{source_dir.rstrip('/')}/{name}.csv", name)
    return spark.read.schema(schemas.FEEDS[name]).parquet(feed_path(source_dir, name))


def _column_orders(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The header lines of the CSV files under a path, each with its files."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"))
    out: dict[tuple[str, ...], list[str]] = {}
    for file, header in lines.groupBy("file_path").agg(F.min_by("value", "at")).collect():
        out.setdefault(tuple(next(csv.reader([header]))), []).append(file)
    return out


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a feed from headered CSV files with ISO dates under its declared schema.

    Columns are matched by header name in every file, so files may order their columns
    differently and have other columns besides; a declared column that a file lacks (older
    exports have no ``received_at``) comes back as a typed null. An empty field is null, a
    quoted empty one is empty text, and quotes inside quotes are doubled; line breaks and
    outer spaces belong to the text. Values that do not parse as their declared type
    become null, as Spark's permissive CSV mode does. Since text may hold line breaks,
    each file is read by one task: export large feeds as many files.
    """
    declared = schemas.FEEDS[name]
    if any(isinstance(f.dataType, T.ArrayType) for f in declared.fields):
        raise ValueError(f"{name} has array columns and cannot be read from CSV")
    by_name = {f.name: f for f in declared.fields}
    orders = _column_orders(spark, path)
    parts = []
    for header, files in sorted(orders.items()):
        present = T.StructType([by_name.get(c, T.StructField(f"_other_{k}", T.StringType())) for k, c in enumerate(header)])
        rows = (spark.read.schema(present).option("header", "true").option("multiLine", "true").option("escape", '"')
                .option("nullValue", NULL_FIELD).option("dateFormat", "yyyy-MM-dd").option("mode", "PERMISSIVE")
                .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS][XXX]").csv(path))
        if len(orders) > 1:
            rows = rows.where(F.col("_metadata.file_path").isin(files))
        parts.append(rows.select(*[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in declared.fields]))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], declared)


def read_feed_stream(spark: SparkSession, path: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one feed's folder (new Parquet files are new rows)."""
    reader = spark.readStream.schema(schemas.FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def nan_to_null(col: str | Column) -> Column:
    """A double column with NaN turned into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


class Feeds:
    """The feeds of one input folder, read lazily with declared schemas.

    ``fmt`` is "parquet" (``<table>.parquet``) or "csv" (``<table>.csv`` with a header);
    without it the session's ``spark.fieldrank.format`` decides.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.source_dir, name, self.fmt)

    @cached_property
    def retailers(self) -> DataFrame:
        return self.read("retailers")

    @cached_property
    def visits(self) -> DataFrame:
        return self.read("visits")

    @cached_property
    def sell_out(self) -> DataFrame:
        return self.read("sell_out")

    @cached_property
    def weather(self) -> DataFrame:
        return self.read("weather")

    @cached_property
    def ndvi(self) -> DataFrame:
        return self.read("ndvi")

    @cached_property
    def pest_reports(self) -> DataFrame:
        return self.read("pest_reports")

    @cached_property
    def crop_catalog(self) -> DataFrame:
        return self.read("crop_catalog")

    @cached_property
    def reps(self) -> DataFrame:
        return self.read("reps")

    @cached_property
    def rep_assignments(self) -> DataFrame:
        return self.read("rep_assignments")

    @cached_property
    def plan_history(self) -> DataFrame:
        return self.read("plan_history")
