"""Data-quality profiles of the raw and merged report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from edpulse.functions.dates import LENIENT_DATE, lenient_date
from edpulse.functions.names import classify_basis, normalize_label, standardize_names
from edpulse.functions.values import parse_number, strip_ws
from edpulse.operators.reshape import ACTIVITY, PIVOT_KEY, SUPPLEMENTARY, sheet_dimension
from edpulse.sources.tables import column


def metric_label_map(eras: dict[str, DataFrame]) -> DataFrame:
    """Per era and distinct raw metric text: its normalised label and number of rows."""
    parts = [df.groupBy(F.col("metric").alias("raw_metric")).agg(F.count(F.lit(1)).alias("cell_count"))
             .select(F.lit(era).alias("source_report"), "raw_metric", "cell_count")
             for era, df in eras.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_report", "raw_metric", normalize_label("raw_metric").alias("metric"), "cell_count")


def sheet_basis_map(eras: dict[str, DataFrame]) -> DataFrame:
    """Per era and distinct sheet: basis, mapped dimension (NULL when unmapped) and rows."""
    parts = []
    for era, df in eras.items():
        counted = df.groupBy("sheet").agg(F.count(F.lit(1)).alias("cell_count"))
        parts.append(counted.select(
            F.lit(era).alias("source_report"), "sheet", classify_basis("sheet").alias("basis"),
            sheet_dimension(F.col("sheet"), era).alias("dimension"), "cell_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_pivot_cells(merged: DataFrame) -> DataFrame:
    """Cells mapping to more than one row under the wide-table key and metric, with the
    number of rows and of distinct value texts (NULL counting as one value)."""
    keys = ["dimension", *PIVOT_KEY, "metric"]
    grouped = merged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count_distinct("value") + F.max(F.when(F.col("value").isNull(), 1).otherwise(0))).cast("bigint")
        .alias("value_count"),
    )
    return grouped.where(F.col("row_count") > 1)


# Value classes of a long report cell, in the order they are tested.
VALUE_CLASSES = ("numeric", "star", "dash", "empty", "null_value", "other")


def value_class(col: str = "value"):
    c = F.col(col)
    trimmed = strip_ws(c)
    return (F.when(c.isNull(), F.lit("null_value"))
            .when(c.rlike(r"^\s*$"), F.lit("empty"))
            .when(parse_number(c).isNotNull(), F.lit("numeric"))
            .when(trimmed == "*", F.lit("star"))
            .when(trimmed == "-", F.lit("dash"))
            .otherwise(F.lit("other")))


def suppression_profile(tables: dict[str, DataFrame], col: str = "value") -> DataFrame:
    """Per table, how many value cells are numeric, suppressed (star, dash), empty, NULL or other."""
    parts = []
    for name, df in tables.items():
        cls = df.select(value_class(col).alias("_cls"))
        parts.append(cls.agg(F.lit(name).alias("table_name"),
                             *[F.count_if(F.col("_cls") == k).alias(k) for k in VALUE_CLASSES]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", *VALUE_CLASSES)


def report_date_quality(tables: dict[str, DataFrame], col: str = "report_date") -> DataFrame:
    """Per table: rows, missing dates, dates readable by the lenient rule, and the rest."""
    parts = []
    for name, df in tables.items():
        c = F.col(col)
        if isinstance(df.schema[col].dataType, DateType):
            valid = c.isNotNull()
        else:
            valid = strip_ws(c.cast("string")).rlike(LENIENT_DATE) & strip_ws(c.cast("string")).try_cast("date").isNotNull()
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(c.isNull()).alias("null_dates"),
            F.count_if(c.isNotNull() & valid).alias("valid_dates"),
            F.count_if(c.isNotNull() & ~F.coalesce(valid, F.lit(False))).alias("invalid_dates"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def era_overlap_cells(merged: DataFrame) -> DataFrame:
    """Cells (dimension, basis, org, date, metric) reported under both eras, with row counts per era."""
    keys = ["dimension", "basis", "org_code", "report_date", "metric"]
    counted = merged.where(F.col("report_date").isNotNull()).groupBy(*keys).agg(
        F.count_if(F.col("source_report") == SUPPLEMENTARY).alias("supplementary_rows"),
        F.count_if(F.col("source_report") == ACTIVITY).alias("activity_rows"),
    )
    return counted.where((F.col("supplementary_rows") > 0) & (F.col("activity_rows") > 0))


HEADER_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("position", IntegerType(), False),
    StructField("raw_name", StringType(), False),
    StructField("clean_name", StringType(), False),
])


def header_map(spark: SparkSession, columns: dict[str, list[str]]) -> DataFrame:
    """One row per table and column position (1-based): raw header and its clean name.

    Built from the tables' schemas alone; no data is read.
    """
    rows = []
    for table, names in columns.items():
        for i, (raw, clean) in enumerate(zip(names, standardize_names(names)), start=1):
            rows.append((table, i, raw, clean))
    return spark.createDataFrame(rows, HEADER_SCHEMA)


def failed_checks(df: DataFrame) -> Column:
    """Names of the checks that a landed report row fails, as an array.

    ``date``: the report date can't be read.  ``code``: no organisation code.  ``value``, for
    reports that have a value column: neither a number nor a suppression mark (``-``, ``*``).
    """
    code = "org_code" if "org_code" in df.columns else "organisation_code"
    failed = {"date": lenient_date("report_date").isNull(), "code": F.coalesce(strip_ws(code), F.lit("")) == ""}
    if "value" in df.columns:
        suppressed = F.coalesce(strip_ws("value").isin("-", "*"), F.lit(False))
        failed["value"] = parse_number("value").isNull() & ~suppressed
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in failed.items()]))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: the kind of its values (number, date or text), how many are not NULL and how many differ."""
    kinds = {"bigint": "number", "double": "number", "date": "date"}
    rows = [F.struct(F.lit(name).alias("column_name"), F.lit(kinds.get(dtype, "text")).alias("kind"),
                     F.count(column(name)).alias("non_null_count"), F.count_distinct(column(name)).alias("distinct_count"))
            for name, dtype in df.dtypes]
    return df.agg(F.array(*rows).alias("columns")).select(F.inline("columns"))
