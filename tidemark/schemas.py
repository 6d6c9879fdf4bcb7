"""Entities, stored table schemas and the owner-mapping view."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType


@dataclass(frozen=True)
class Entity:
    """One extracted module: ``name`` keys the checkpoint, ``module`` is the source's module name."""

    name: str
    module: str
    table: str
    incremental: bool


CONTACTS = Entity("contacts", "Contacts", "contacts_raw", True)
DEALS = Entity("deals", "Deals", "deals_raw", True)
USERS = Entity("users", "users", "users_raw", False)
# Extraction order within a job.
ENTITIES = (CONTACTS, DEALS, USERS)
RECORD_MODULES = (CONTACTS.module, DEALS.module)
INCREMENTAL = {e.name: e for e in ENTITIES if e.incremental}


def entity(name: str) -> Entity:
    """The incremental entity called ``name``; anything else is rejected."""
    if name not in INCREMENTAL:
        raise ValueError(f"Unsupported entity: {name!r}; expected one of {sorted(INCREMENTAL)}")
    return INCREMENTAL[name]


def module_rank(module: Column) -> Column:
    expr = None
    for i, e in enumerate(ENTITIES, start=1):
        expr = F.when(module == e.module, F.lit(i)) if expr is None else expr.when(module == e.module, F.lit(i))
    return expr


def entity_name_of(module: Column) -> Column:
    expr = None
    for e in ENTITIES:
        expr = F.when(module == e.module, F.lit(e.name)) if expr is None else expr.when(module == e.module, F.lit(e.name))
    return expr


def _s(name: str, nullable: bool = True) -> StructField:
    return StructField(name, StringType(), nullable)


def _t(name: str, nullable: bool = True) -> StructField:
    return StructField(name, TimestampNTZType(), nullable)


RECORD_TABLE = StructType([
    _s("record_id", False), _s("owner_id"), _s("owner_name"), _t("created_time_utc"), _t("modified_time_utc"),
    _s("payload_json", False), _t("last_synced_at_utc", False),
])
USER_TABLE = StructType([
    _s("record_id", False), _s("full_name"), _s("email"), _s("status"), _s("payload_json", False),
    _t("last_synced_at_utc", False),
])
STATE_TABLE = StructType([_s("entity_name", False), _t("last_modified_time_utc"), _t("updated_at_utc", False)])
RUN_LOG_TABLE = StructType([
    StructField("run_id", LongType(), False),
    StructField("job_id", LongType(), False),
    _s("module_api_name", False),
    StructField("written", BooleanType(), False),
    StructField("rows_upserted", LongType()),
    _t("incremental_from_utc"),
    _t("last_modified_written_utc"),
    _t("mark_before"),
    _t("mark_after"),
])
QUARANTINE_TABLE = StructType([
    StructField("seq", LongType(), False), _s("module", False), StructField("run_id", LongType(), False),
    _s("reason", False), _s("payload", False),
])

VERDICT_TABLE = StructType([
    StructField("run_id", LongType(), False), _s("module", False), StructField("complete", BooleanType(), False),
    StructField("last_page", IntegerType()), StructField("kept_records", LongType()), _s("reason"),
])

HISTORY_TABLE = StructType([
    _s("module", False), _s("record_id", False), StructField("run_id", LongType(), False), _t("valid_from_utc", False),
    _t("valid_to_utc"), _s("owner_id"), _s("owner_name"), _t("created_time_utc"), _t("modified_time_utc"), _s("payload_json", False),
])

#: Every version of contacts and deals with the period in which it was current.
HISTORY = "record_history"
#: The saved marks, one current row per entity.
STATE = "sync_state"

TABLES = {
    CONTACTS.table: RECORD_TABLE,
    DEALS.table: RECORD_TABLE,
    USERS.table: USER_TABLE,
    HISTORY: HISTORY_TABLE,
    STATE: STATE_TABLE,
    "sync_log": RUN_LOG_TABLE,
    "quarantine": QUARANTINE_TABLE,
    "run_verdicts": VERDICT_TABLE,
}

# Tables with a row or so for each run.
SMALL_TABLES = {STATE, "sync_log", "run_verdicts"}

# Tables whose rows are replaced by key.
TABLE_KEYS = {CONTACTS.table: "record_id", DEALS.table: "record_id", USERS.table: "record_id"}

OWNER_MAPPING_VIEW = "vw_owner_mapping"
