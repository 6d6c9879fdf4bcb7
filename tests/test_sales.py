import datetime as dt
from decimal import Decimal

import pytest
from landing_builder import LandingBuilder

from tidemark.jobs import sales
from tidemark.operators.components import linked_by_values


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up contacts, deals and users."""
    b = LandingBuilder()
    b.run(1, 1, "Contacts", hours=0).page(1, "Contacts", 1, records=[
        {"id": "5", "Email": " Ann@X.example\t", "Phone": "+1 (20) 30", "Owner": {"id": "7"}},
        {"id": "4", "Email": "ANN@x.EXAMPLE", "Phone": "44"},
        {"id": "30", "Email": "other@x.example", "Phone": "4-4"},
        {"id": "6", "Email": "alone@x.example", "Phone": "none"},
        {"id": "8", "Email": "", "Phone": "n/a"},
        {"id": "9", "Email": "  ", "Phone": 44},
        {"id": "10", "Email": None},
        {"id": "11", "Email": "left@x.example"},
        {"id": "12", "Email": "left@x.example"},
    ])
    b.run(2, 1, "Deals", hours=1).page(2, "Deals", 1, records=[
        '{"id": "D1", "Amount": 12345678901234567890.1234565, "Probability": 50, "Closing_Date": "2024-02-29", "Stage": "Open", "Owner": {"id": "7"}, "Modified_Time": "2024-01-01T00:00:00Z"}',
        '{"id": "D2", "Amount": 0.1, "Probability": null, "Closing_Date": "2024-02-01", "Stage": "Open", "Owner": {"id": "7"}, "Modified_Time": "2024-01-01T00:00:00Z"}',
        '{"id": "D3", "Amount": "5", "Probability": 10, "Closing_Date": "2024-02-31", "Stage": 3, "Modified_Time": "2024-01-01T00:00:00Z"}',
        '{"id": "D4", "Stage": "Won"}',
    ])
    b.run(3, 1, "users", hours=2).page(3, "users", 1, records=[{"id": "7", "full_name": "Seven", "email": "s@x"}])
    # The next day contact 12 has another address, and two deals move on; a re-read line changes nothing.
    b.run(4, 2, "Contacts", hours=24).page(4, "Contacts", 1, records=[{"id": "12", "Email": "new@x.example"}])
    b.run(5, 2, "Deals", hours=25).page(5, "Deals", 1, records=[
        '{"id": "D1", "Amount": 12345678901234567890.1234565, "Probability": 50, "Closing_Date": "2024-02-29", "Stage": "Won", "Owner": {"id": "7"}, "Modified_Time": "2024-01-01T12:00:00Z"}',
        '{"id": "D2", "Amount": 0.1, "Closing_Date": "2024-02-01", "Stage": "Open", "Owner": {"id": "7"}, "Modified_Time": "2024-01-01T00:00:00Z"}',
        '{"id": "D3", "Amount": "5", "Stage": "Won", "Modified_Time": "2024-01-02T00:00:00Z"}',
    ], copies=2)
    return b.land(spark)


def test_contacts_are_grouped_through_any_chain_of_emails_and_phones(spark, folder):
    found = {r["record_id"]: (r["group_id"], r["group_size"], r["owner_id"]) for r in sales.duplicate_contact_groups(spark, folder).collect()}
    assert found == {"30": ("30", 3, None), "4": ("30", 3, None), "5": ("30", 3, "7")}


def test_nodes_linked_by_values_equal_a_plain_search(spark):
    held = [(n, v) for n in range(60) for v in (n // 3, 100 + n // 7 if n % 7 < 2 else 1000 + n)]
    group = {n: n for n, _ in held}
    for _ in group:
        for n, v in held:
            low = min(group[m] for m, w in held if w == v)
            group[n] = min(group[n], low)
    want = {n: g for n, g in group.items() if list(group.values()).count(g) > 1}
    found = linked_by_values(spark.createDataFrame(held, "node long, value long"))
    assert {r["node"]: r["root"] for r in found.collect()} == want


def test_forecast_sums_are_exact(spark, folder):
    rows = {(r["owner_id"], r["closing_month"], r["stage"]): r for r in sales.deal_forecast(spark, folder).collect()}
    february = dt.date(2024, 2, 1)
    assert set(rows) == {("7", february, "Won"), ("7", february, "Open"), (None, None, "Won")}
    won = rows["7", february, "Won"]
    assert won["amount"] == Decimal("12345678901234567890.123457") and won["expected"] == Decimal("6172839450617283945.06172850")
    assert (won["owner_name"], won["email"], won["deals"]) == ("Seven", "s@x", 1)
    assert rows["7", february, "Open"]["amount"] == Decimal("0.1") and rows["7", february, "Open"]["expected"] is None
    assert (rows[None, None, "Won"]["deals"], rows[None, None, "Won"]["amount"]) == (2, None)


def test_stage_flow_counts_moves_once(spark, folder):
    found = sorted(sales.deal_stage_flow(spark, folder).collect(), key=lambda r: r["from_stage"] or "")
    assert [tuple(r) for r in found] == [(None, "Won", 1, 1, 24.0, 24.0), ("Open", "Won", 1, 1, 12.0, 12.0)]


def test_pipeline_holds_each_day_what_was_stored_at_its_end(spark, folder):
    found = {(r["day_utc"].day, r["stage"]): (r["deals"], r["amount"]) for r in sales.pipeline_by_day(spark, folder).collect()}
    big = Decimal("12345678901234567890.123457")
    assert found == {
        (1, "Open"): (2, big + Decimal("0.1")), (1, None): (1, None), (1, "Won"): (1, None),
        (2, "Open"): (1, Decimal("0.1")), (2, "Won"): (3, big),
    }


def test_accounts_hold_their_contacts_and_deals(spark):
    b = LandingBuilder()
    account = lambda i, key, name: {"id": i, "Account_Name": {"id": key, "name": name}, "Modified_Time": f"2024-01-01T0{i}:00:00Z"}
    b.run(1, 1, "Contacts").page(1, "Contacts", 1, records=[account("1", "A", "Old"), account("2", "A", "Řeka"), account("3", None, "Nameless"), {"id": "4", "Account_Name": "text"}])
    deals = [("D1", "1", 1.5), ("D2", "2", 2), ("D3", "3", 4), ("D4", "99", None), ("D5", None, 8)]
    b.run(2, 1, "Deals").page(2, "Deals", 1, records=[{"id": i, "Contact_Name": {"id": c}, "Amount": a} for i, c, a in deals])
    found = {r["account_id"]: tuple(r)[1:] for r in sales.account_overview(spark, b.land(spark)).collect()}
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    assert found == {"A": ("Řeka", 2, 2, Decimal("3.5"), at(2)), None: (None, 2, 3, Decimal(12), at(3))}
