"""Validation and decoding of ride messages, entirely as JVM expressions.

A payload is accepted when it is exactly one JSON object (double quotes only,
nothing after it, no NaN, no repeated key) whose nine known keys are present
with the right JSON types, whose timestamp parses, and whose ride id is not
null. The first failing check names the reject reason:

``malformed``      not one object, a repeated key, or a known key of wrong type
``missing_field``  one of the nine keys is absent
``bad_timestamp``  the timestamp is null or does not parse
``null_key``       the ride id is null

Decoding uses Spark's VARIANT type: ``try_parse_json`` rejects repeated keys,
single quotes and NaN, and keeps the exact JSON type of every value. Parsing
stops after the first complete value, so trailing text is caught with a second
check. A payload with no braces but those around it cannot have ended earlier; any
other one must also parse when wrapped as ``[payload]``, which is only possible when
nothing follows the object.

A payload with nothing but the nine keys and plain values is recognized by a pattern and read
as typed columns, which takes less time; VARIANT values are made for the others only.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import PAYLOAD_FIELDS
from .timestamps import parse_event_time

TEXT_FIELDS = ("ride_id", "timestamp", "ride_status")
INTEGER_FIELDS = ("point_idx", "passenger_count")
NUMBER_FIELDS = ("latitude", "longitude", "meter_reading", "meter_increment")

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
NULL_KEY = "null_key"
REASONS = (MALFORMED, MISSING_FIELD, BAD_TIMESTAMP, NULL_KEY)

DOC = "_doc"

#: Text with one opening brace, first, and one closing brace, last.
FLAT_OBJECT = r"^[ \t\r\n]*\{[^{}]*\}[ \t\r\n]*\z"


def _value(value_col) -> Column:
    return F.col(value_col) if isinstance(value_col, str) else value_col


def wrapped_document(value_col="value") -> Column:
    """The payload parsed inside ``{"x": ...}``; null when that is not JSON."""
    v = _value(value_col)
    return F.try_parse_json(F.concat(F.lit('{"x":'), v, F.lit("}")))


def _computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each computed once per row however often it is used.

    They are produced by a generator over a one-element array. Catalyst never
    merges expressions or pushes a filter below a generator's output, so neither
    later columns nor filters (such as ``reason IS NULL``) repeat the work.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_document(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_doc``, the wrapped payload parsed once per row."""
    return _computed_once(df, **{DOC: wrapped_document(F.col(value_col))})


def is_single_object(value_col="value", doc: Column | None = None) -> Column:
    """True when the payload is exactly one JSON object and nothing else."""
    v = _value(value_col)
    doc = wrapped_document(v) if doc is None else doc
    return (
        v.isNotNull()
        & doc.isNotNull()
        & (
            v.rlike(FLAT_OBJECT)
            | (
                F.coalesce(F.json_array_length(F.concat(F.lit("["), v, F.lit("]"))) == 1, F.lit(False))
                & v.rlike(r"^[ \t\r\n]*\{")
            )
        )
    )


def field(doc: Column, name: str, type_: str | None = None) -> Column:
    path = f"$.x.{name}"
    return F.try_variant_get(doc, path, type_ or "variant")


def json_type(doc: Column, name: str) -> Column:
    """JSON type name of a key (BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID, ...)."""
    return F.schema_of_variant(field(doc, name))


def _plain_object() -> str:
    """Pattern of an object with as many keys as there are known ones, each with a value that reads the same as VARIANT and as typed column.

    These are texts without escapes and numbers without exponent. Keys are told apart by their
    first letter only, which settles the type.
    """
    space, number = r"[ \t\r\n]*", r"-?\d+"
    kinds = ((TEXT_FIELDS, r'"[^"\\]*"'), (INTEGER_FIELDS, number), (NUMBER_FIELDS, rf"{number}(?:\.\d+)?"))
    pairs = [rf'[{"".join(sorted({name[0] for name in names}))}][^"\\]*"{space}:{space}{value}' for names, value in kinds]
    pair = rf'{space}"(?>{"|".join(pairs)}){space}'
    return rf"^{space}\{{{pair}" + rf",{pair}" * (len(PAYLOAD_FIELDS) - 1) + rf"\}}{space}\z"


PLAIN_OBJECT = _plain_object()


# The nine known fields as variants, fetched with one lookup; an absent key
# gives SQL NULL and an explicit JSON null a VOID variant.
PARTS_TYPE = "struct<" + ",".join(f"{n}:variant" for n in PAYLOAD_FIELDS) + ">"

_TARGET_TYPES = {
    "ride_id": "string",
    "point_idx": "bigint",
    "latitude": "double",
    "longitude": "double",
    "timestamp": "string",
    "meter_reading": "double",
    "meter_increment": "double",
    "ride_status": "string",
    "passenger_count": "bigint",
}


def _type_ok(part: Column, name: str) -> Column:
    t = F.schema_of_variant(part)
    if name in TEXT_FIELDS:
        ok = t.isin("STRING", "VOID")
    elif name in INTEGER_FIELDS:
        ok = t.isin("BIGINT", "VOID")
    else:
        ok = t.isin("BIGINT", "DOUBLE", "VOID") | t.startswith("DECIMAL")
    # An absent key has no type; it is judged by the missing-field check.
    return part.isNull() | ok


def with_decoded(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed document, the typed payload fields and ``reason``.

    Adds ``timestamp_text`` (the payload's timestamp as text) and the nine
    payload fields typed as in the raw event table, with ``timestamp`` the UTC
    event time. ``reason`` is null for accepted messages.

    Each step reads what the step before has computed once: the fields of a plain payload
    or else those of its document, their typed values, and the event time.
    """
    v, read = F.col(value_col), F.col("_read")
    typed_fields = ",".join(f"{n} {t}" for n, t in _TARGET_TYPES.items())
    d = _computed_once(df, _read=F.when(v.rlike(PLAIN_OBJECT), F.from_json(v, typed_fields)))
    # There are as many keys as known ones, so none is repeated or unknown if none is missing.
    plain = functools.reduce(Column.__and__, [read.getField(n).isNotNull() for n in PAYLOAD_FIELDS])
    d = _computed_once(d, _plain=plain, _parts=F.when(~plain, F.try_variant_get(wrapped_document(v), "$.x", PARTS_TYPE)))
    plain = F.col("_plain")
    parts = {n: F.col("_parts").getField(n) for n in PAYLOAD_FIELDS}
    types_ok = F.lit(True)
    present = F.lit(True)
    for name in PAYLOAD_FIELDS:
        types_ok = types_ok & _type_ok(parts[name], name)
        present = present & parts[name].isNotNull()
    typed = {}
    for name, type_ in _TARGET_TYPES.items():
        # A decimal has no negative zero; adding zero removes it from a double.
        known = read.getField(name) + F.lit(0.0) if type_ == "double" else read.getField(name)
        typed[name] = F.when(plain, known).otherwise(F.try_variant_get(parts[name], "$", type_))
    typed["timestamp_text"] = typed.pop("timestamp")
    failed = (
        F.when(plain, F.lit(None).cast("string"))
        .when(~is_single_object(v, F.col("_parts")) | ~types_ok, F.lit(MALFORMED))
        .when(~present, F.lit(MISSING_FIELD))
    )
    d = _computed_once(d, _failed=failed, **typed)
    d = _computed_once(d, timestamp=parse_event_time("timestamp_text"))
    reason = (
        F.when(F.col("_failed").isNotNull(), F.col("_failed"))
        .when(F.col("timestamp").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("ride_id").isNull(), F.lit(NULL_KEY))
    )
    d = _computed_once(d, reason=reason)
    # The document is only parsed for those who read it.
    return d.select(*df.columns, wrapped_document(v).alias(DOC), "timestamp_text", *PAYLOAD_FIELDS, "reason")


def top_level_keys(value_col="value") -> Column:
    """Top-level key names of a JSON object payload, in document order."""
    return F.json_object_keys(_value(value_col))
