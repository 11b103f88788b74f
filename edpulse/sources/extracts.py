"""Stacking many per-period CSV extracts of one report into one table.

Extract files of one report change their header layout over time (the newer
era renames its organisation columns).  A multi-file CSV scan binds columns by
position, so files with different headers must never share a scan: the files
are grouped by header, each group is read in one scan, names are made snake
case and conformed to the common breakdown columns, and the groups are stacked
by name.  Tags encoded in the folder layout (``.../period=<label>/part-*.csv``)
come back as columns through Spark's partition discovery, and each row keeps
the name of the file it came from.
"""

from __future__ import annotations

import csv
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.functions.names import standardize_names
from edpulse.operators.reshape import ACTIVITY_COLUMNS, SUPPLEMENTARY_COLUMNS


def list_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> list[str]:
    """Paths of the extract files under ``root`` (a listing only; file contents are not read)."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", pattern).load(root).select("path"))
    return sorted(r.path for r in listing.collect())


def group_by_header(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Files grouped by their header row.  Headers are read by one distributed job; only the
    (file, header) pairs, one per file, come back to the driver to plan the scans."""
    def first_lines(batches):
        # Runs in the tasks; self-contained so that workers need nothing from this package.
        import pandas as pd
        import pyarrow.fs as pafs

        for pdf in batches:
            heads = []
            for path in pdf["path"]:
                if path.startswith("file:"):
                    fs, inner = pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
                else:
                    fs, inner = pafs.FileSystem.from_uri(path)
                chunk = b""
                with fs.open_input_stream(inner) as f:
                    while b"\n" not in chunk:
                        block = f.read(1 << 16)
                        if not block:
                            break
                        chunk += block
                heads.append(chunk.split(b"\n", 1)[0].decode("utf-8").rstrip("\r"))
            yield pd.DataFrame({"path": pdf["path"], "header": heads})

    listing = spark.createDataFrame([(f,) for f in files], "path string")
    heads = listing.mapInPandas(first_lines, "path string, header string").collect()
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for row in heads:
        groups[tuple(next(csv.reader([row.header])))].append(row.path)
    return dict(groups)


def _conform(df: DataFrame) -> DataFrame:
    named = df.toDF(*standardize_names(df.columns))
    cols = set(named.columns)
    mapping = ACTIVITY_COLUMNS if "parent_organisation" in cols else SUPPLEMENTARY_COLUMNS
    if not set(mapping) - {"period_label"} <= cols:
        return named
    return named.select(*[F.col(c).alias(mapping.get(c, c)) for c in named.columns])


def stack_period_extracts(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """All extracts under ``root`` as one table: one scan per header layout, columns made
    snake case and conformed, stacked by name, tagged with period, sheet and source file."""
    groups = group_by_header(spark, list_files(spark, root, pattern))
    parts = []
    for files in groups.values():
        scanned = (spark.read.option("header", "true").option("inferSchema", "false")
                   .option("basePath", root).csv(files))
        tagged = scanned.withColumn("source_file", F.col("_metadata.file_name"))
        parts.append(_conform(tagged))
    if not parts:
        raise ValueError(f"no extracts matching {pattern!r} under {root}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
