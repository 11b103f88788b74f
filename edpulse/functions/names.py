"""Header and label normalisation.

Two related rules exist.  Table headers are made into unique snake_case column
names (with a length cap and collision suffixes) because they become schema
fields.  Metric labels inside long reports are normalised without a cap or
suffix, so that spellings of one metric from two report eras merge.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest clean column name kept as is; longer names are shortened to
# HEADER_KEEP characters plus "_" and the first HEADER_HASH_DIGITS hex digits
# of the MD5 of the whole cleaned name.
HEADER_MAX_LEN = 100
HEADER_KEEP = 90
HEADER_HASH_DIGITS = 6

_NON_ALNUM = re.compile(r"[^0-9a-zA-Z]+")


def clean_header(name: str) -> str:
    """Snake-case one header: non-alphanumeric runs to ``_``, outer ``_`` stripped, lowercased,
    long results shortened with an MD5 suffix."""
    cleaned = _NON_ALNUM.sub("_", name).strip("_").lower()
    if len(cleaned) > HEADER_MAX_LEN:
        digest = hashlib.md5(cleaned.encode("utf-8")).hexdigest()[:HEADER_HASH_DIGITS]
        cleaned = f"{cleaned[:HEADER_KEEP]}_{digest}"
    return cleaned


def standardize_names(names: Iterable[str]) -> list[str]:
    """Unique snake_case names for a table's headers, resolving collisions left to right.

    A name already taken gets the first free suffix ``_1``, ``_2`` ...  The mapping reads
    only the schema, so it runs on the driver without touching data.
    """
    taken: set[str] = set()
    out: list[str] = []
    for name in names:
        base = clean_header(name)
        candidate = base
        n = 0
        while candidate in taken:
            n += 1
            candidate = f"{base}_{n}"
        taken.add(candidate)
        out.append(candidate)
    return out


def normalize_label(col: Column | str) -> Column:
    """Metric label key: lowercase, runs outside ``[0-9a-z]`` to ``_``, outer ``_`` stripped.

    Surrounding white space disappears with the outer underscores, and accented letters
    count as separators, so ``'Total Attendances'`` and ``'total  attendances '`` agree.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"[^0-9a-z]+", "_"), r"^_+|_+$", "")


# Report bases, by what the sheet name contains (case ignored): type 1 and 2
# departments, urgent treatment centres, or all department types.
BASIS_TYPE_1_2 = "Type 1 & 2"
BASIS_UTC = "UTC"
BASIS_ALL = "All Types"


def classify_basis(col: Column | str) -> Column:
    """Basis of a sheet: contains ``t1`` gives Type 1 & 2, else ``utc`` gives UTC, else All Types."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    return (
        F.when(c.contains("t1"), F.lit(BASIS_TYPE_1_2))
        .when(c.contains("utc"), F.lit(BASIS_UTC))
        .otherwise(F.lit(BASIS_ALL))
    )
