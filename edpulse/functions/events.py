"""Strict decoding of JSON event payloads.

A body decodes when it is one complete JSON object in which each known field,
when present, has the right JSON type (or is null).  Parsing uses Spark's
VARIANT type, so the body is parsed once per row on the JVM and each field's
JSON type can be checked exactly: ``from_json`` would silently turn a JSON
number into text or the text ``"2"`` into an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight fields of an attendance event and their types.
EVENT_FIELDS: tuple[tuple[str, str], ...] = (
    ("event_id", "string"),
    ("arrival_time", "string"),
    ("org_code", "string"),
    ("org_name", "string"),
    ("attendance_type", "int"),
    ("age_band", "string"),
    ("gender", "string"),
    ("disposition", "string"),
)
EVENT_FIELD_NAMES = tuple(n for n, _ in EVENT_FIELDS)

# Reasons a feed body is set aside.
NULL_BODY = "null_body"
EMPTY_BODY = "empty_body"
NOT_JSON = "not_json"
WRONG_TYPE = "wrong_type"

# Variant type names (as schema_of_variant reports them) accepted per field:
# absent (NULL), JSON null (VOID), and the field's own JSON type.
_STRING_TYPES = ("STRING",)
_INTEGER_TYPES = ("BIGINT",)


def marked_body(b: Column) -> Column:
    """A text parsed as the first element of an array whose second is the text's digest.

    The parser stops after the first value of a text; here anything behind it breaks the array or
    moves the digest.
    """
    return F.try_parse_json(F.concat(F.lit("["), b, F.lit(',"'), F.md5(b.cast("binary")), F.lit('"]')))


def whole_value(b: Column, marked: Column) -> Column:
    """The variant of a text that is exactly one JSON value, else NULL (see ``marked_body``)."""
    return F.when(F.try_variant_get(marked, "$[1]", "string") == F.md5(b.cast("binary")), F.variant_get(marked, "$[0]", "variant"))


def known_fields(v: Column) -> Column:
    """The known fields of an object as a struct of variants, found in one pass; NULL for any other value."""
    return F.try_variant_get(v, "$", "struct<" + ", ".join(f"{name}: variant" for name in EVENT_FIELD_NAMES) + ">")


def decoded_struct(b: Column, known: Column, types: list[Column]) -> Column:
    """A struct of ``reason`` and the eight typed event fields.

    ``b`` is the body text, ``known`` its ``known_fields`` and ``types`` their JSON type names
    (``schema_of_variant`` of each).  ``reason`` is NULL for a decodable
    body, else one of ``null_body``, ``empty_body``, ``not_json`` (not exactly one complete
    JSON object) or ``wrong_type`` (an object whose known field has the wrong JSON type).
    """
    types_ok = None
    for (name, kind), t in zip(EVENT_FIELDS, types):
        if kind == "int":
            ok = t.isNull() | (t == "VOID") | (t.isin(*_INTEGER_TYPES)
                                               & F.try_variant_get(known[name], "$", "int").isNotNull())
        else:
            ok = t.isNull() | (t == "VOID") | t.isin(*_STRING_TYPES)
        types_ok = ok if types_ok is None else (types_ok & ok)
    reason = (
        F.when(b.isNull(), F.lit(NULL_BODY))
        .when(b.rlike(r"^\s*$"), F.lit(EMPTY_BODY))
        .when(known.isNull(), F.lit(NOT_JSON))
        .when(~types_ok, F.lit(WRONG_TYPE))
    )
    fields = [
        F.try_variant_get(known[name], "$", "int" if kind == "int" else "string").alias(name)
        for name, kind in EVENT_FIELDS
    ]
    return F.struct(reason.alias("reason"), *fields)


def payload_struct(body: Column | str = "body") -> Column:
    """``decoded_struct`` of a body column as one expression (parses the body once per
    reference; use ``decode_payloads`` on DataFrames)."""
    b = F.col(body) if isinstance(body, str) else body
    known = known_fields(whole_value(b, marked_body(b)))
    return decoded_struct(b, known, [F.schema_of_variant(known[name]) for name in EVENT_FIELD_NAMES])


def payload_columns(body: Column | str = "body") -> tuple[Column, list[Column]]:
    """``(reason, fields)`` of ``payload_struct`` as separate columns."""
    s = payload_struct(body)
    return s["reason"], [s[name].alias(name) for name in EVENT_FIELD_NAMES]


def decode_payloads(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns and ``body``, plus ``reason`` and the eight event fields.

    The body is parsed once into a variant column, its known fields are taken out together, each
    field's JSON type is projected once, and the decoded struct is emitted through ``inline``: Catalyst neither inlines
    projections into a generator nor pushes filters on its output below it, so a filter on
    ``reason`` cannot copy the parse into itself.  All of it stays in generated code.
    """
    marked = df.select(*keep, body, marked_body(F.col(body)).alias("_marked"))
    parsed = marked.select(*keep, body, known_fields(whole_value(F.col(body), F.col("_marked"))).alias("_known"))
    known = F.col("_known")
    typed = parsed.select(*keep, body, "_known", *[F.schema_of_variant(known[n]).alias(f"_t{i}") for i, n in enumerate(EVENT_FIELD_NAMES)])
    decoded = decoded_struct(F.col(body), known, [F.col(f"_t{i}") for i in range(len(EVENT_FIELDS))])
    return typed.select(*keep, body, F.inline(F.array(decoded)))
