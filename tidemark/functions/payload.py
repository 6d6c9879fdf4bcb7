"""Field extraction from landed JSON payloads.

A payload is parsed once into a ``VARIANT`` column; every field is read from it
with ``try_variant_get``. The landed text itself is never rewritten, because a
variant sorts object keys and the stored record must stay as the source sent it.

Parsing relies on ``spark.sql.variant.allowDuplicateKeys`` being true so that an
object repeating a field keeps its last value, as the source intends; call
:func:`configure_session` once per session.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip

# Owner objects in the order the sync looks at them.
OWNER_FIELDS = ("Owner", "Contact_Owner", "Account_Owner")

SESSION_SETTINGS = {
    # An object may repeat a field; the later occurrence is the newer value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure_session(spark: SparkSession) -> None:
    """Apply the session settings payload parsing depends on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def parse(payload: Column) -> Column:
    """JSON text to VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(payload)


def is_object(payload: Column, parsed: Column) -> Column:
    """True when the payload is exactly one JSON object (JSON allows space, tab, CR and LF before it).

    The parser stops after the first value and ignores what follows. Text after the object
    shows in an array of the payload and its hash, a number that the payload itself can't hold:
    the hash is then not the second value.
    """
    mark = F.xxhash64(payload)
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), mark.cast("string"), F.lit("]")))
    followed = F.coalesce(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.lit(False))
    return parsed.isNotNull() & payload.rlike(r"^[ \t\n\r]*\{") & followed


def field(parsed: Column, name: str) -> Column:
    """A top-level field as a VARIANT; NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(parsed, f"$['{name}']", "variant")


def field_type(value: Column) -> Column:
    """JSON type of a VARIANT value: string, number, boolean, null, object or array."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def text_of(value: Column) -> Column:
    """A VARIANT value as text: strings unquoted, numbers as written, JSON for the rest."""
    return F.try_variant_get(value, "$", "string")


def string_only(value: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", text_of(value))


def record_key(id_value: Column) -> Column:
    """Record key from the ``id`` field: stripped text, NULL when missing, null or blank.

    An integer id is written as its digits, so ``0`` is a valid key.
    """
    return F.nullif(strip(text_of(id_value)), F.lit(""))


def _non_empty_object(value: Column) -> Column:
    return F.coalesce(F.size(F.try_variant_get(value, "$", "map<string,variant>")) > 0, F.lit(False))


def chosen_owner(fields: list[Column]) -> Column:
    """The first owner object with at least one field; strings, arrays, null and {} are passed over."""
    expr = None
    for value in fields:
        expr = F.when(_non_empty_object(value), value) if expr is None else expr.when(_non_empty_object(value), value)
    return expr


def owner_id(owner: Column) -> Column:
    return F.try_variant_get(owner, "$.id", "string")


def owner_name(owner: Column) -> Column:
    return F.try_variant_get(owner, "$.name", "string")
