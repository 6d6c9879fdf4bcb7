import datetime as dt
import json
import tempfile
import uuid
from pathlib import Path

import pytest
from landing_builder import RUNS

from tidemark.operators.pages import page_verdicts
from tidemark.plans.sync import sync_pending
from tidemark.sinks.scratch import shared_folder
from tidemark.sinks.tables import TableStore
from tidemark.sources.pages import land_page_files, page_lines, page_table, read_page_files

# Made-up records for the test; the long decimal checks that the element text is kept.
PAGES = {
    ("Contacts", 1): [
        {"data": ['{"id": "1", "Amount": 1250.100000000000000001}', '{"id": " 2 "}'], "info": {"more_records": True}},
        {"data": ['{"id":"3","Name":"\\u00e9"}'], "info": {"more_records": False}},
    ],
    ("Contacts", 2): [
        {"data": ['{"id": "4"}'], "info": {"more_records": True}},
        {},
    ],
    ("Deals", 3): [
        {"data": [], "info": {"more_records": True}},
        {"data": ['{"id": "D1"}'], "info": {"more_records": False}},
    ],
}


def _land(root: Path, pages=PAGES) -> None:
    for (module, run_id), bodies in pages.items():
        folder = root / f"module={module}" / f"run_id={run_id}"
        folder.mkdir(parents=True)
        for n, body in enumerate(bodies, start=1):
            text = json.dumps({k: v for k, v in body.items() if k != "data"} | (
                {} if "data" not in body else {"data": None}))
            if "data" in body:
                text = text.replace('"data": null', '"data": [' + ", ".join(body["data"]) + "]")
            (folder / f"page-{n}.json").write_text(text)


def test_page_files_round_trip_to_lines_in_order(spark):
    root = Path(tempfile.mkdtemp(prefix="tidemark-pages-"))
    _land(root)
    pages = read_page_files(spark, str(root))
    lines = page_lines(pages).orderBy("seq").collect()
    assert [r["payload"] for r in lines] == [
        '{"id": "1", "Amount": 1250.100000000000000001}', '{"id": " 2 "}', '{"id":"3","Name":"\\u00e9"}',
        '{"id": "4"}', '{"id": "D1"}',
    ]
    assert [(r["run_id"], r["page_no"], r["pos"]) for r in lines] == [(1, 1, 0), (1, 1, 1), (1, 2, 0), (2, 1, 0), (3, 2, 0)]
    table = page_table(pages)
    runs = table.select("run_id", "module").distinct()
    verdicts = {r["run_id"]: (r["complete"], r["last_page"]) for r in page_verdicts(runs, table).collect()}
    assert verdicts == {1: (True, 2), 2: (True, 2), 3: (True, 2)}


def test_truncated_page_file_fails_the_read(spark):
    root = Path(tempfile.mkdtemp(prefix="tidemark-pages-"))
    folder = root / "module=Contacts" / "run_id=9"
    folder.mkdir(parents=True)
    # A deliberately truncated response body, made up for the test.
    (folder / "page-1.json").write_text('{"data": ["{\\"id\\": \\"1\\"}"], "info": {"more_rec')
    with pytest.raises(Exception):
        read_page_files(spark, str(root)).collect()


def test_long_pages_keep_all_records_in_order(spark):
    records = [str(i) for i in range(1500)]
    pages = spark.createDataFrame([("Contacts", 3, p, None, records) for p in (1, 2)], "module string, run_id long, page_no int, more_records boolean, records array<string>")
    lines = page_lines(pages).orderBy("seq").collect()
    assert [(r["page_no"], r["payload"]) for r in lines] == [(p, x) for p in (1, 2) for x in records]
    assert len({r["seq"] for r in lines}) == 3000


def test_runs_numbered_by_date_and_time_are_synced(spark):
    root = Path(tempfile.mkdtemp(prefix="tidemark-pages-"))
    first, second = 20240201013000, 20240202013000
    _land(root, {
        ("Contacts", first): [{"data": ['{"id": "1", "n": 1}', '{"id": "1", "n": 2}'], "info": {"more_records": True}}, {"data": ['{"id": "2"}']}],
        ("Contacts", second): [{"data": ['{"id": "2", "n": 3}']}],
    })
    runs = [(run, run, "Contacts", "timer", False, None, dt.datetime(2024, 2, day)) for day, run in ((1, first), (2, second))]
    store = TableStore(spark, f"{shared_folder(spark)}/tests/{uuid.uuid4().hex[:10]}", f"p_{uuid.uuid4().hex[:10]}").ensure_tables()
    sync_pending(land_page_files(spark.createDataFrame(runs, RUNS), str(root)), store)
    assert sorted(r["payload_json"] for r in store.read("contacts_raw").collect()) == ['{"id": "1", "n": 2}', '{"id": "2", "n": 3}']
