"""Where the layer tables live and how they are named in the catalog.

Every table lives in its own folder ``<root>/<layer>/<name>`` and is registered
as an external Parquet table ``<schema>.<name>``.  Table names must be a single
plain path segment, so no write can ever land on a layer root or outside it.

The root is an argument.  When none is given it is derived from the session:
the shared folder the cluster names in ``spark.checkpoint.dir`` (falling back
to ``spark.sql.warehouse.dir``), plus a folder per source so that loads of
different sources never mix.
"""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

RAW = "raw"
ACCEPTED = "accepted"
CLEANED = "cleaned"
REPORTING_V1 = "reporting_v1"
REPORTING_V2 = "reporting_v2"
QUARANTINE = "quarantine"
CONTROL = "control"

# Catalog schema per layer.
SCHEMAS = {
    RAW: "ae_raw",
    ACCEPTED: "ae_accepted",
    CLEANED: "ae_cleaned",
    REPORTING_V1: "ae_reporting_v1",
    REPORTING_V2: "ae_reporting",
    QUARANTINE: "ae_quarantine",
    CONTROL: "ae_control",
}

_PLAIN_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_name(name: str) -> str:
    """Reject table names that are not one plain path segment."""
    if not _PLAIN_NAME.match(name or ""):
        raise ValueError(f"table name must be a plain identifier, got {name!r}")
    return name


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for job output."""
    conf = spark.conf
    base = conf.get("spark.checkpoint.dir", None) or conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def source_tag(source: str) -> str:
    """A folder name for one source: its base name plus a short hash of its full path."""
    norm = os.path.abspath(source) if "://" not in source else source
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = re.sub(r"[^0-9A-Za-z]+", "_", os.path.basename(norm.rstrip("/"))).strip("_") or "source"
    return f"{base}_{digest}"


@dataclass(frozen=True)
class Layout:
    """Storage root of the layer tables and the catalog schema of each layer."""

    root: str
    schema_prefix: str = ""

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, root: str | None = None) -> "Layout":
        """The layout given ``root``, or a per-source folder under the session's shared root."""
        if root is not None:
            return cls(root.rstrip("/"))
        return cls(f"{shared_root(spark)}/edpulse/{source_tag(source)}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{check_name(name)}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{check_name(name)}"

    def schema(self, layer: str) -> str:
        return self.schema_prefix + SCHEMAS[layer]

    def table(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{check_name(name)}"
