"""The sync jobs over three landed jobs whose results can be read off by hand."""

import datetime as dt

import pytest
from landing_builder import LandingBuilder

from tidemark.jobs import landing as landed, sync

DAY = 24  # hours


def _changed(key, day, **fields):
    return {"id": key, "Modified_Time": f"{day}T00:00:00Z", **fields}


def _owner(key):
    return {"Owner": {"id": key, "name": f"Owner {key}"}}


@pytest.fixture(scope="module")
def folder(spark):
    """Jobs of 1 January, 1 February and 16 February 2024, on either side of each job's cut-over."""
    b = LandingBuilder()
    b.run(1, 1, "Contacts", hours=0).page(1, "Contacts", 1, records=[_changed("1", "2023-12-01", **_owner("7")), _changed("2", "2023-12-02")])
    b.run(2, 1, "Deals", hours=1).page(2, "Deals", 1, records=[_changed("D1", "2023-12-03")])
    b.run(3, 1, "users", hours=2).page(3, "users", 1, records=[{"id": "7", "full_name": "Seven", "email": "7@x"}, {"id": "8", "full_name": "Eight"}])
    b.run(4, 2, "Contacts", hours=31 * DAY).page(4, "Contacts", 1, records=[_changed("1", "2024-01-20", **_owner("8")), _changed("3", "2024-01-21", **_owner("7"))])
    b.run(5, 2, "Deals", hours=31 * DAY + 1).page(5, "Deals", 1, records=[_changed("D1", "2024-01-22", **_owner("9"))])
    b.run(6, 2, "users", hours=31 * DAY + 2).page(6, "users", 1, records=[{"id": "7", "full_name": "Sieben", "email": "7@y"}])
    b.run(7, 3, "Contacts", hours=46 * DAY).page(7, "Contacts", 1, records=[_changed("2", "2024-02-10"), _changed("4", "2024-02-09")])
    b.run(8, 3, "Deals", hours=46 * DAY + 1).page(8, "Deals", 1, records=[_changed("D2", "not a time")])
    b.run(9, 3, "users", hours=46 * DAY + 2).page(9, "users", 1, records=[{"id": "9", "full_name": "Nine"}])
    return b.land(spark)


def _rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def _day(text):
    return dt.datetime.fromisoformat(text)


CONTACTS = [("1", _day("2024-01-20")), ("2", _day("2024-02-10")), ("3", _day("2024-01-21")), ("4", _day("2024-02-09"))]
DEALS = [("D1", _day("2024-01-22")), ("D2", None)]
OWNERS = [("7", "Sieben", "7@y"), ("8", "Eight", None), ("9", "Nine", None)]


def test_incremental_sync_reports_keys_written_since_the_cut_over(spark, folder):
    found = _rows(sync.incremental_sync(spark, folder), "module", "record_id", "action")
    assert found == [
        ("Contacts", "1", "update"), ("Contacts", "2", "update"), ("Contacts", "3", "insert"), ("Contacts", "4", "insert"),
        ("Deals", "D1", "update"), ("Deals", "D2", "insert"),
    ]


def test_a_restarted_sync_ends_with_all_rows(spark, folder):
    assert _rows(sync.resume_sync(spark, folder), "record_id", "modified_time_utc") == CONTACTS + DEALS


def test_one_batch_replaces_matched_rows_whole_and_keeps_the_others(spark, folder):
    assert _rows(sync.upsert_records(spark, folder), "record_id", "modified_time_utc") == CONTACTS
    assert _rows(sync.upsert_users(spark, folder), "record_id", "full_name") == [("7", "Sieben"), ("8", "Eight"), ("9", "Nine")]


def test_one_cycle_of_an_entity(spark, folder):
    row = sync.sync_entity(spark, folder).first()
    assert (row["rows_upserted"], row["keys_inserted"], row["keys_updated"]) == (2, 1, 1)
    assert row["last_modified_written_utc"] == _day("2024-02-10")


def test_owner_mapping_now_and_before(spark, folder):
    assert _rows(sync.owner_mapping(spark, folder), "owner_id", "owner_name", "email") == OWNERS
    assert _rows(sync.owner_mapping_as_of(spark, folder), "owner_id", "owner_name", "email") == [("7", "Seven", "7@x")]


def test_the_next_extraction_starts_before_the_saved_mark(spark, folder):
    rows = {r["entity_name"]: r for r in sync.next_extraction_bounds(spark, folder).collect()}
    assert {name: r["saved_mark"] for name, r in rows.items()} == {"contacts": _day("2024-02-10"), "deals": _day("2024-01-22")}
    assert all(r["since_utc"] < r["saved_mark"] and r["header"] for r in rows.values())


def test_contacts_in_a_relational_table(spark, folder):
    assert _rows(sync.jdbc_upsert_sink(spark, folder), "record_id", "modified_time_utc") == CONTACTS


def test_profiles_of_fields_and_times(spark, folder):
    fields = {(r["module"], r["field"]): (r["lines"], r["share"]) for r in landed.payload_field_profile(spark, folder).collect()}
    assert fields["Contacts", "id"] == (6, 1.0) and fields["Contacts", "Owner"] == (3, 0.5) and fields["users", "email"] == (2, 0.5)
    forms = _rows(landed.timestamp_format_profile(spark, folder), "module", "form", "lines", "unparsed")
    assert ("Contacts", "iso_z", 6, 0) in forms and [r[2:] for r in forms if r[0] == "Deals" and r[3]] == [(1, 1)]
