"""Stored-table limits, checked before any write.

The stored tables declare NVARCHAR lengths counted in UTF-16 code units and need
every payload to be one JSON object. A batch with any violation is rejected
whole; keys repeated within a batch are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import longer_than

KEY_LIMIT = 100
OWNER_ID_LIMIT = 100
OWNER_NAME_LIMIT = 255
FULL_NAME_LIMIT = 255
EMAIL_LIMIT = 320
STATUS_LIMIT = 100

COUNT_COLUMNS = ("bad_json", "too_long_key", "too_long_owner", "too_long_user")


def _keyed() -> Column:
    return F.col("record_id").isNotNull()


def too_long_key() -> Column:
    return _keyed() & longer_than(F.col("record_id"), KEY_LIMIT)


def too_long_owner() -> Column:
    return _keyed() & (
        longer_than(F.col("owner_id"), OWNER_ID_LIMIT) | longer_than(F.col("owner_name"), OWNER_NAME_LIMIT)
    )


def too_long_user() -> Column:
    return _keyed() & (
        longer_than(F.col("full_name"), FULL_NAME_LIMIT)
        | longer_than(F.col("email"), EMAIL_LIMIT)
        | longer_than(F.col("status"), STATUS_LIMIT)
    )


def all_ok(prefix: str = "") -> Column:
    return F.greatest(*[F.coalesce(F.col(prefix + c), F.lit(0)) for c in COUNT_COLUMNS]) == 0


def quarantine_reason() -> Column:
    """Why a projected contact or deal line cannot be stored, or NULL when it can."""
    return (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("record_id").isNull(), F.lit("no_key"))
        .when(too_long_key() | too_long_owner(), F.lit("too_long"))
    )
