from landing_builder import LandingBuilder

from tidemark.operators.pages import page_verdicts


def _verdicts(spark, builder):
    lnd = builder.build(spark)
    return {r["run_id"]: (r["complete"], r["last_page"], r["kept_records"], r["reason"])
            for r in page_verdicts(lnd.runs, lnd.pages).collect()}


def test_page_walk_decides_completeness(spark):
    b = LandingBuilder()
    # 1: true then false -> complete at 2
    b.run(1, 1, "Contacts").page(1, "Contacts", 1, more=True, records=[{"id": "a"}]).page(1, "Contacts", 2, records=[{"id": "b"}])
    # 2: no paging info on page 1, page 2 exists -> ends at 1
    b.run(2, 2, "Contacts").page(2, "Contacts", 1, more=None, records=[{"id": "a"}]).page(2, "Contacts", 2, records=[{"id": "b"}])
    # 3: empty page saying more follow, then the last page
    b.run(3, 3, "Contacts").page(3, "Contacts", 1, more=True).page(3, "Contacts", 2, records=[{"id": "c"}])
    # 4: a 204 after a full page
    b.run(4, 4, "Contacts").page(4, "Contacts", 1, more=True, records=[{"id": "d"}]).page(4, "Contacts", 2, status=204, more=None)
    # 5: only a 304
    b.run(5, 5, "Contacts").page(5, "Contacts", 1, status=304, more=None)
    # 6: page 2 missing
    b.run(6, 6, "Contacts").page(6, "Contacts", 1, more=True, records=[{"id": "e"}]).page(6, "Contacts", 3)
    # 7: unreadable page 2 (the error text is made up for the test)
    b.run(7, 7, "Contacts").page(7, "Contacts", 1, more=True).page(7, "Contacts", 2, more=None, error="truncated")
    # 8: no pages at all
    b.run(8, 8, "Contacts")
    # 9: a failed request after the terminal page does not matter
    b.run(9, 9, "Contacts").page(9, "Contacts", 1, records=[{"id": "f"}]).page(9, "Contacts", 2, status=500, error="x")
    got = _verdicts(spark, b)
    assert got[1] == (True, 2, 2, None)
    assert got[2] == (True, 1, 1, None)
    assert got[3] == (True, 2, 1, None)
    assert got[4][:2] == (True, 2)
    assert got[5][:2] == (True, 1)
    assert got[6] == (False, None, None, "missing_page")
    assert got[7] == (False, None, None, "error_page")
    assert got[8] == (False, None, None, "missing_page")
    assert got[9] == (True, 1, 1, None)
