"""Timestamp normalisation for the mixed text forms a CRM sends.

Every function returns ``TIMESTAMP_NTZ`` holding UTC wall-clock time and never
consults the session time zone: values are built with ``try_make_timestamp_ntz``
and offsets are subtracted as day-time intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strip

# ISO 8601, once Z is spelled +00:00: a date YYYY-MM-DD or YYYYMMDD, or a week date YYYY-Www[-D] or
# YYYYWww[D]; optionally any one character and hh, hh:mm or hh:mm:ss (colons everywhere or nowhere),
# with a fraction after '.' or ',' (digits past the sixth are dropped); after a time, optionally a
# sign and an offset hh, hh:mm or hh:mm:ss, again with or without colons.
_HOUR, _SIXTY = r"([01]\d|2[0-3])", r"([0-5]\d)"
ISO_PATTERN = (
    r"(?s)^(\d{4})(?:(-?)(\d\d)\2(\d\d)|-W(\d\d)(?:-(\d)(?!\d))?|W(\d\d)(\d)?)"
    rf"(?:.{_HOUR}(?:(:?){_SIXTY}(?:\10{_SIXTY}(?:[.,](\d{{1,6}})\d*)?)?)?"
    rf"(?:([+-]){_HOUR}(?:(:?){_SIXTY}(?:\16{_SIXTY})?)?)?)?$"
)
# The groups above, joined by '|' in this order: year, month, day, week, weekday, hour, minute,
# second, fraction, sign, offset hour, offset minute, offset second.
ISO_PARTS = "$1|$3|$4|$5$7|$6$8|$9|$11|$12|$13|$14|$15|$17|$18"

# The ISO form of most times, once Z is spelled +00:00: every part is there, at a fixed place, except a fraction.
PLAIN_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR}:{_SIXTY}:{_SIXTY}[+-]{_HOUR}:{_SIXTY}$"

# Day-first text as exported to spreadsheets: dd-mm-yyyy hh:mm[:ss], one-digit
# parts allowed, always with a time.
DAY_FIRST_PATTERN = r"^(\d\d?)-(\d\d?)-(\d{4})\s+(\d\d?):(\d\d?)(?::(\d\d?))?$"


def _parts(text: Column, pattern: str, replacement: str) -> Column:
    """Capture groups of ``pattern`` as an array, in one regex pass; NULL when it does not match."""
    return F.when(text.rlike(pattern), F.split(F.regexp_replace(text, pattern, replacement), r"\|"))


def _part(parts: Column, i: int) -> Column:
    return F.element_at(parts, i)


def _int_or(text: Column, default: int) -> Column:
    return F.when(text == "", F.lit(default)).otherwise(text.cast("int"))


def _seconds(whole: Column, fraction: Column) -> Column:
    frac = F.when(fraction == "", F.lit("0")).otherwise(fraction)
    return F.concat(_int_or(whole, 0).cast("string"), F.lit("."), F.rpad(frac, 6, "0")).cast("decimal(8,6)")


def _iso_spelling(stripped: Column) -> Column:
    return F.replace(stripped, F.lit("Z"), F.lit("+00:00"))


def _plain(text: Column) -> Column:
    """The value of text that matches ``PLAIN_PATTERN``; NULL when there is no such day."""
    hours, minutes = F.substring(text, 20, 3), F.concat(F.substring(text, 20, 1), F.substring(text, 24, 2))
    offset = F.make_dt_interval(F.lit(0), hours.cast("int"), minutes.cast("int"), F.lit(0))
    return F.substring(text, 1, 19).try_cast("timestamp_ntz") - offset


def _iso(text: Column) -> Column:
    return _iso_from_parts(_parts(_iso_spelling(text), ISO_PATTERN, ISO_PARTS))


def _days(count: Column) -> Column:
    return F.make_dt_interval(count, F.lit(0), F.lit(0), F.lit(0))


def _iso_from_parts(p: Column) -> Column:
    year = _part(p, 1).cast("int")
    time = _int_or(_part(p, 6), 0), _int_or(_part(p, 7), 0), _seconds(_part(p, 8), _part(p, 9))
    by_day = F.try_make_timestamp_ntz(year, _part(p, 2).cast("int"), _part(p, 3).cast("int"), *time)
    # Week 1 is the week of 4 January; a week belongs to the year that its Thursday lies in.
    week, weekday = _part(p, 4).cast("int"), _int_or(_part(p, 5), 1)
    fourth = F.try_make_timestamp_ntz(year, F.lit(1), F.lit(4), *time)
    monday = fourth + _days((week - 1) * 7 - F.weekday(fourth))
    exists = (week >= 1) & weekday.between(1, 7) & (F.year(monday + _days(F.lit(3))) == year)
    local = F.when(_part(p, 4) == "", by_day).when(exists, monday + _days(weekday - 1))
    sign = F.when(_part(p, 10) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours, minutes, seconds = (_int_or(_part(p, i), 0) * sign for i in (11, 12, 13))
    return F.when(year >= 1, local - F.make_dt_interval(F.lit(0), hours, minutes, seconds))


DAY_FIRST_PARTS = "$1|$2|$3|$4|$5|$6"


def _day_first(text: Column) -> Column:
    return _day_first_from_parts(_parts(text, DAY_FIRST_PATTERN, DAY_FIRST_PARTS))


def _day_first_from_parts(p: Column) -> Column:
    day, month, year, hour, minute = (_part(p, i).cast("int") for i in range(1, 6))
    second = _int_or(_part(p, 6), 0)
    valid = (hour < 24) & (minute < 60) & (second < 60) & (year >= 1)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)")))


def parse_utc(text: Column) -> Column:
    """Parse stripped CRM time text to UTC: ISO 8601 first, then day-first.

    Impossible dates and times, a day-first date without a time and any other
    text give NULL.
    """
    t = strip(text)
    return F.coalesce(_iso(t), _day_first(t))


def with_utc(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``columns`` (new name -> text column) parsed as :func:`parse_utc` does.

    The parse runs as projections: stripped text, whether it has the plain form,
    the capture groups of each other form, then the assembled value. Each regex
    then runs once per value, because the optimizer keeps a projection separate
    rather than copy a costly expression into every place that uses it.
    """
    stripped = {f"_{out}_t": strip(F.col(src)) for out, src in columns.items()}
    plain = {f"_{out}_plain": _iso_spelling(F.col(f"_{out}_t")).rlike(PLAIN_PATTERN) for out in columns}
    df = df.withColumns(stripped).withColumns(plain)
    parts, values = {}, {}
    for out in columns:
        t, is_plain = F.col(f"_{out}_t"), F.col(f"_{out}_plain")
        parts[f"_{out}_iso"] = F.when(~is_plain, _parts(_iso_spelling(t), ISO_PATTERN, ISO_PARTS))
        parts[f"_{out}_dmy"] = F.when(~is_plain, _parts(t, DAY_FIRST_PATTERN, DAY_FIRST_PARTS))
        other = F.coalesce(_iso_from_parts(F.col(f"_{out}_iso")), _day_first_from_parts(F.col(f"_{out}_dmy")))
        values[out] = F.when(is_plain, _plain(_iso_spelling(t))).otherwise(other)
    return df.withColumns(parts).withColumns(values).drop(*stripped, *plain, *parts)


def parse_utc_number(digits: Column) -> Column:
    """A JSON number read as time text: only eight digits (YYYYMMDD) form a valid date."""
    return F.when(
        digits.rlike(r"^\d{8}$"),
        F.try_make_timestamp_ntz(
            F.substring(digits, 1, 4).cast("int"), F.substring(digits, 5, 2).cast("int"),
            F.substring(digits, 7, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"),
        ),
    )


def since_header(ts: Column) -> Column:
    """Change-bound header text: whole seconds, ``T`` separator and ``+00:00``."""
    text = F.substring(ts.cast("string"), 1, 19)
    return F.when(ts.isNotNull(), F.concat(F.regexp_replace(text, " ", "T"), F.lit("+00:00")))


def minus_minutes(ts: Column, minutes: int) -> Column:
    """Subtract a lookback in whole minutes, keeping any fraction of a second."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)), F.lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double; exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
