import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.timestamps import parse_utc, since_header, minus_minutes

CASES = [
    ("2024-03-01T10:00:00+05:30", dt.datetime(2024, 3, 1, 4, 30)),
    ("2024-03-01T10:00+05:30", dt.datetime(2024, 3, 1, 4, 30)),
    ("2024-03-01T23:30:00-08:00", dt.datetime(2024, 3, 2, 7, 30)),
    ("2024-03-01T10:00:00Z", dt.datetime(2024, 3, 1, 10)),
    ("2024-03-01 10:00:00", dt.datetime(2024, 3, 1, 10)),
    ("20240301T100000", dt.datetime(2024, 3, 1, 10)),
    ("2024-03-10T02:30:00", dt.datetime(2024, 3, 10, 2, 30)),
    ("2024-03-01", dt.datetime(2024, 3, 1)),
    ("20240301", dt.datetime(2024, 3, 1)),
    ("2024-03-01T10:00:00.1234567Z", dt.datetime(2024, 3, 1, 10, 0, 0, 123456)),
    ("2024-03-01T10:00:00,5", dt.datetime(2024, 3, 1, 10, 0, 0, 500000)),
    ("01-03-2024 10:00", dt.datetime(2024, 3, 1, 10)),
    ("01-03-2024 10:00:30", dt.datetime(2024, 3, 1, 10, 0, 30)),
    ("1-3-2024 9:5", dt.datetime(2024, 3, 1, 9, 5)),
    ("  2024-03-01T10:00:00Z\t\n", dt.datetime(2024, 3, 1, 10)),
    ("01-03-2024", None),
    ("31-02-2024 10:00", None),
    ("2024-03-01T10:00:60", None),
    ("2024", None),
    ("2024-03", None),
    ("2024-3-1", None),
    ("10:00:00", None),
    ("junk", None),
    ("N/A", None),
    ("", None),
    ("   ", None),
    ("2024-0301", None),
    ("0000-01-01", None),
    ("2024-03-01T10:00+24:00", None),
    ("2024-W09", dt.datetime(2024, 2, 26)),
    ("2024W095", dt.datetime(2024, 3, 1)),
    ("2024-W09-5T10:00+05:30", dt.datetime(2024, 3, 1, 4, 30)),
    ("2020-W53-5", dt.datetime(2021, 1, 1)),
    ("2021-W53", None),
    ("2024-W00", None),
    ("2024-W09-8", None),
    ("2024-03-01T10:00+0530", dt.datetime(2024, 3, 1, 4, 30)),
    ("2024-03-01T10:00:00+05", dt.datetime(2024, 3, 1, 5)),
    ("2024-03-01x10:00", dt.datetime(2024, 3, 1, 10)),
    ("2024-03-01T10:00:00+05:30:15", dt.datetime(2024, 3, 1, 4, 29, 45)),
    ("2024-03-01T10:00:00-053015", dt.datetime(2024, 3, 1, 15, 30, 15)),
    ("2024-03-01T10:00:00+05:3015", None),
    ("2024-03-01T10:0030", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_utc_matches_table_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
        got = {r["t"]: r["u"] for r in df.select("t", parse_utc(F.col("t")).alias("u")).collect()}
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == {t: want for t, want in CASES}


def test_header_cuts_to_seconds_and_lookback_keeps_fraction(spark):
    df = spark.createDataFrame([("2024-03-01 10:00:00.5",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("mark")
    )
    since = minus_minutes(F.col("mark"), 5)
    row = df.select(since.alias("since"), since_header(since).alias("header")).first()
    assert row["since"] == dt.datetime(2024, 3, 1, 9, 55, 0, 500000)
    assert row["header"] == "2024-03-01T09:55:00+00:00"
