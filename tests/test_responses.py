"""Raw page responses and page files on their way to a sync. All bodies are made up for the tests."""

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from landing_builder import RUNS, T0
from test_sync import _rows, _store

from tidemark.plans.sync import extraction_bounds, sync_pending
from tidemark.sources.pages import land_page_files, land_pages
from tidemark.sources.responses import envelope, response_pages, response_runs


@pytest.mark.parametrize(
    "body, expected",
    [
        (' {"data" : [ {"a": 1.10} ,{"b":"],}"} ] , "info":{"more_records":true}} ', (True, True, ['{"a": 1.10}', '{"b":"],}"}'])),
        ('{"info": {}, "users": [{"id": "\\u00e9"}]}', (True, False, ['{"id": "\\u00e9"}'])),
        ('{"data": [1], "data": [2, 3]}', (True, False, ["2", "3"])),
        ('{"data": [], "info": {"more_records": "true"}}', (True, False, [])),
        ('{"data": null}', (True, False, [])),
        ("{}", (True, False, [])),
        ("[]", (False, False, [])),
        ('{"data": [{"id"', (False, False, [])),
        ("{} {}", (False, False, [])),
        ('{"data": [NaN]}', (False, False, [])),
        ("", (False, False, [])),
        (None, (False, False, [])),
    ],
)
def test_envelope(body, expected):
    assert envelope(body) == expected


def test_responses_sync_under_the_sources_module_names(spark):
    later = T0 + dt.timedelta(minutes=1)
    page = lambda *records, more=False: json.dumps({"data": list(records), "info": {"more_records": more}})
    rows = [
        (1, 1, 1, "Contacts", 1, 500, T0, "busy"),
        (2, 1, 1, "Contacts", 1, 200, later, page({"id": "1"}, {"id": "1", "v": 2}, more=True)),
        (2, 1, 1, "Contacts", 1, 200, later, page({"id": "1"}, {"id": "1", "v": 2}, more=True)),
        (3, 1, 1, "Contacts", 2, 204, later, None),
        (4, 1, 2, "Opportunities", 1, 200, later, page({"id": "D1"})),
        (5, 2, 3, "Contacts", 1, 200, later, '{"data": [{"id": "2"}'),
        (6, 2, 4, "Opportunities", 1, 200, later, page({"id": "D2"})),
    ]
    responses = spark.createDataFrame(rows, "response_id long, job_id long, run_id long, module string, page_no int, http_status int, fetched_at timestamp_ntz, body string")
    store = _store(spark)
    sync_pending(land_pages(response_runs(responses), response_pages(responses), {"deals": "Opportunities"}), store)
    assert _rows(store.read("contacts_raw"), "record_id", "payload_json", "last_synced_at_utc") == [("1", '{"id": "1", "v": 2}', T0)]
    assert _rows(store.read("deals_raw"), "record_id") == [("D1",)]


def test_bodies_reach_python_in_small_batches(spark):
    rows = [(1, 1, 1, "Contacts", 1, 200, T0, '{"data": [{"id": "1"}]}')]
    responses = spark.createDataFrame(rows, "response_id long, job_id long, run_id long, module string, page_no int, http_status int, fetched_at timestamp_ntz, body string")
    pages = response_pages(responses)
    assert _rows(pages, "page_no", "records") == [(1, ['{"id": "1"}'])]
    # An Arrow batch would hold up to 10,000 bodies at once.
    plan = pages._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_page_files_to_the_next_extraction_bound(spark):
    root = Path(tempfile.mkdtemp(prefix="tidemark-pages-"))
    folder = root / "module=People" / "run_id=1"
    folder.mkdir(parents=True)
    (folder / "page-1.json").write_text('{"data": [{"id": "1", "Modified_Time": "2024-01-01T10:00:00.5Z"}]}')
    runs = spark.createDataFrame([(1, 1, "People", "timer", False, None, T0)], RUNS)
    store = _store(spark)
    sync_pending(land_page_files(runs, str(root), {"contacts": "People"}), store)
    since = dt.datetime(2024, 1, 1, 9, 55, 0, 500000)
    found = {r["entity_name"]: (r["since_utc"], r["header"]) for r in extraction_bounds(store).collect()}
    assert found == {"contacts": (since, "2024-01-01T09:55:00+00:00"), "deals": (None, None)}
