"""Reading raw report tables and writing layer tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edpulse.functions.values import PLAIN_NUMBER, strip_ws
from edpulse.sources.layout import Layout

# The six raw report tables and the name each is landed under.
REPORT_DATASETS: dict[str, str] = {
    "ae_monthly_returns": "monthly_ae_summary",
    "ae_provider_returns": "ae_by_provider",
    "nel_growth_returns": "nel_ytd_growth_rates",
    "supplementary_cells": "ecds_supplementary",
    "activity_cells": "ecds_activity",
    "performance_cells": "ecds_performance",
}
FEED_TABLE = "ae_event_feed"

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"


def column(name: str) -> Column:
    """The column of exactly that name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Scan one raw Parquet table of a source folder."""
    return spark.read.parquet(source_path(source_dir, table))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header row, as text: headers verbatim, quoted line breaks and outer spaces kept, empty text as NULL.

    Add lineage columns and types afterwards (``add_lineage``, ``infer_types``).
    """
    rows = spark.read.options(header=True, multiLine=True, escape='"').csv(path)
    return rows.replace("", None)


def infer_types(df: DataFrame) -> DataFrame:
    """Text columns as ``bigint``, ``double`` or ``date`` where every value reads as one; all others stay text.

    All rows are looked at, in one aggregate, so the types don't depend on how a table is split into files.
    A column without values stays text.
    """
    def always(test: Column) -> Column:
        return F.coalesce(F.bool_and(test), F.lit(False))

    found = df.agg(*[F.struct(
        always(strip_ws(c).rlike(r"^[+-]?[0-9]{1,18}$")).alias("whole"), always(strip_ws(c).rlike(PLAIN_NUMBER)).alias("number"),
        always(F.when(c.isNotNull(), c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & c.try_cast("date").isNotNull())).alias("date"),
    ).alias(str(i)) for i, c in enumerate(map(column, df.columns))]).first()

    def typed(col: Column, is_: Row) -> Column:
        if is_.number:
            return strip_ws(col).cast("bigint" if is_.whole else "double")
        return col.cast("date") if is_.date else col

    return df.select(*[typed(column(c), is_).alias(c) for c, is_ in zip(df.columns, found)])


def add_lineage(df: DataFrame, source_file: str | Column | None = None,
                at: dt.datetime | Column | None = None) -> DataFrame:
    """Add ``_source_file`` (the file name each row was read from) and ``_ingested_at``.

    ``_ingested_at`` defaults to ``current_timestamp()``, which Spark evaluates once per
    query, so all rows of one load carry the same stamp.
    """
    if source_file is None:
        file_col = F.col("_metadata.file_name")
    elif isinstance(source_file, str):
        file_col = F.lit(source_file)
    else:
        file_col = source_file
    if at is None:
        at_col = F.current_timestamp()
    elif isinstance(at, dt.datetime):
        at_col = F.lit(at).cast("timestamp")
    else:
        at_col = at
    return df.withColumns({SOURCE_FILE: file_col, INGESTED_AT: at_col})


def read_landed(spark: SparkSession, source_dir: str, table: str, at: dt.datetime | None = None) -> DataFrame:
    """A raw report table as it is landed: values unchanged plus the two lineage columns."""
    return add_lineage(read_source(spark, source_dir, table), at=at)


def ensure_schema(spark: SparkSession, schema: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")


def register_external(spark: SparkSession, full_name: str, path: str, schema: StructType) -> DataFrame:
    """Point the catalog name at the Parquet folder ``path`` (an external table).

    An external entry for another folder is re-pointed (dropping an external entry
    removes metadata only); a managed table of that name is left alone and reported.
    """
    if spark.catalog.tableExists(full_name):
        table = spark.catalog.getTable(full_name)
        if table.tableType != "EXTERNAL":
            raise ValueError(f"{full_name} exists as a {table.tableType.lower()} table")
        spark.sql(f"DROP TABLE {full_name}")
    spark.catalog.createTable(full_name, path=path, source="parquet", schema=schema)
    return spark.table(full_name)


def write_table(df: DataFrame, layout: Layout, layer: str, name: str,
                partition_by: Iterable[str] = ()) -> DataFrame:
    """Replace a layer table's data and schema and register it as an external Parquet table.

    Spark's overwrite replaces the files of that table's own folder only; a rerun
    leaves one copy of the data.  Returns the table read back by name.
    """
    spark = df.sparkSession
    ensure_schema(spark, layout.schema(layer))
    writer = df.write.format("parquet").mode("overwrite").option("path", layout.path(layer, name))
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    full = layout.table(layer, name)
    writer.saveAsTable(full)
    return read_layer(spark, layout, layer, name)


def read_layer(spark: SparkSession, layout: Layout, layer: str, name: str) -> DataFrame:
    """A layer table of this root, read by its path: catalog names are shared by all roots."""
    return spark.read.parquet(layout.path(layer, name))


def table_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
                 with_columns: bool = True) -> DataFrame:
    """One row per table: its row count and, optionally, its column count.

    Each count is a global aggregate with partial counts per task; the per-table
    one-row results are stacked with ``unionByName``.
    """
    parts = []
    for name, df in tables.items():
        cols = [F.lit(name).alias(name_col), F.count(F.lit(1)).cast("bigint").alias("row_count")]
        if with_columns:
            cols.append(F.lit(len(df.columns)).cast("int").alias("column_count"))
        parts.append(df.agg(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
