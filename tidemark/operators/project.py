"""Projection of landed lines into the stored row shapes.

Each payload is parsed once; the key, owner and timestamps are read from the
parsed value and the landed text is carried along unchanged as ``payload_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import payload as P
from tidemark.functions.timestamps import parse_utc_number, with_utc

RECORD_ROW = (
    "record_id", "owner_id", "owner_name", "created_time_utc", "modified_time_utc", "payload_json",
)
USER_ROW = ("record_id", "full_name", "email", "status", "payload_json")


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_v", P.parse(F.col("payload")))


def _f(name: str) -> Column:
    return P.field(F.col("_v"), name)


def text_field(name: str) -> Column:
    """A top-level payload field that is a JSON string, for ``extra`` columns of :func:`project_records`."""
    return P.string_only(_f(name))


def object_field(name: str, part: str, strings_only: bool = False) -> Column:
    """The field ``part`` of a top-level payload object as text, or only if it is a JSON string."""
    value = F.try_variant_get(_f(name), f"$['{part}']", "variant")
    return P.string_only(value) if strings_only else P.text_of(value)


def number_field(name: str, kind: str) -> Column:
    """A top-level payload field that is a JSON number, as the decimal type ``kind``, rounded half up.

    The digits come from the payload's text; NULL when the number doesn't fit.
    """
    exact = F.from_json(F.col("payload"), f"`{name}` {kind}")[name]
    return F.when(P.field_type(_f(name)) == "number", exact)


def key_column() -> Column:
    return P.record_key(_f("id"))


def project_records(lines: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Add the stored contact or deal columns to every line, keyless ones included.

    ``extra`` names further columns, made with :func:`text_field`, :func:`number_field` or from
    the landed columns.

    Extra columns: ``is_object`` (the payload is one JSON object) and
    ``mark_time``, the modification time as the checkpoint reads it, where a JSON
    number counts by its digits.
    """
    owner = P.chosen_owner([_f(name) for name in P.OWNER_FIELDS])
    modified = _f("Modified_Time")
    extracted = _parsed(lines).select(
        *lines.columns,
        P.is_object(F.col("payload"), F.col("_v")).alias("is_object"),
        key_column().alias("record_id"),
        P.owner_id(owner).alias("owner_id"),
        P.owner_name(owner).alias("owner_name"),
        P.string_only(_f("Created_Time")).alias("_created"),
        P.string_only(modified).alias("_modified"),
        F.when(P.field_type(modified) == "number", P.text_of(modified)).alias("_modified_number"),
        *[column.alias(name) for name, column in (extra or {}).items()],
    )
    timed = with_utc(extracted, {"created_time_utc": "_created", "modified_time_utc": "_modified"})
    return timed.select(
        *lines.columns, "is_object", "record_id", "owner_id", "owner_name", "created_time_utc", "modified_time_utc",
        F.coalesce(F.col("modified_time_utc"), parse_utc_number(F.col("_modified_number"))).alias("mark_time"),
        F.col("payload").alias("payload_json"), *(extra or {}),
    )


def project_users(lines: DataFrame) -> DataFrame:
    """Add the stored user columns to every user line.

    ``full_name`` falls back to ``name`` when it is missing, null, not a string
    or empty; a blank or padded name is kept as it is.
    """
    full = _f("full_name")
    full_text = F.when((F.schema_of_variant(full) == "STRING") & (P.text_of(full) != ""), P.text_of(full))
    return _parsed(lines).select(
        *lines.columns,
        P.is_object(F.col("payload"), F.col("_v")).alias("is_object"),
        key_column().alias("record_id"),
        F.coalesce(full_text, P.text_of(_f("name"))).alias("full_name"),
        P.text_of(_f("email")).alias("email"),
        P.text_of(_f("status")).alias("status"),
        F.col("payload").alias("payload_json"),
    )


def keyed(df: DataFrame) -> DataFrame:
    """Drop lines without a usable key."""
    return df.filter(F.col("record_id").isNotNull())
