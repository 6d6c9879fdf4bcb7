"""Raw page responses: one row per request, with the response body as it came.

A request that failed is tried again and leaves a row for each try. The last response of a page
counts. A body is taken apart in Python, as no built-in function keeps the exact text of an array's
elements.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.merge import last_write_per_key


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} isn't JSON")


# Numbers stay text: only their place matters, and they may have more digits than Python converts.
_value = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant).raw_decode
_space = re.compile(r"[ \t\n\r]*").match


def _after(text: str, at: int) -> int:
    """The next place with more than white space, beyond the bracket, comma or colon at `at`."""
    return _space(text, _space(text, at).end() + 1).end()


def _fields(text: str, at: int) -> dict[str, int]:
    """Where each field's value starts in the valid object at `at`."""
    found, at = {}, _after(text, at)
    while text[at] == '"':
        name, end = _value(text, at)
        found[name] = _after(text, end)
        end = _space(text, _value(text, found[name])[1]).end()
        if text[end] == "}":
            break
        at = _after(text, end)
    return found


def _elements(text: str, at: int) -> list[str]:
    """The exact text of each element of the valid array at `at`."""
    found, at = [], _after(text, at)
    while text[at] != "]":
        end = _value(text, at)[1]
        found.append(text[at:end])
        at = _space(text, end).end()
        if text[at] == ",":
            at = _after(text, at)
    return found


def envelope(body: str | None) -> tuple[bool, bool, list[str]]:
    """Whether a body is one JSON object, whether more pages follow, and its records' exact texts.

    Records are in the array `data`, or `users` for the directory. Of a repeated field the last counts.
    """
    unreadable = (False, False, [])
    try:
        text = body or ""
        start = _space(text).end()
        whole, end = _value(text, start)
        if not isinstance(whole, dict) or _space(text, end).end() != len(text):
            return unreadable
    except (ValueError, RecursionError):
        return unreadable
    info = whole.get("info")
    field = next((f for f in ("data", "users") if isinstance(whole.get(f), list)), None)
    return True, isinstance(info, dict) and info.get("more_records") is True, _elements(text, _fields(text, start)[field]) if field else []


def response_pages(responses: DataFrame) -> DataFrame:
    """One row per run and page with its records, from the response with the greatest `response_id`."""
    # Not in Arrow batches: these hold thousands of bodies, each with up to 200 records.
    envelopes = F.udf(envelope, "readable boolean, more_records boolean, records array<string>", useArrow=False)
    last = last_write_per_key(responses, ["run_id", "page_no"], "response_id")
    read = last.withColumn("body", F.when(F.col("http_status") == 200, F.col("body"))).withColumn("page", envelopes("body"))
    unreadable = (F.col("http_status") == 200) & ~F.col("page.readable")
    return read.select(
        F.col("response_id").alias("page_id"), "run_id", "module", "page_no", "http_status", "fetched_at",
        "page.more_records", "page.records",
        F.when(unreadable, F.lit("the body isn't one JSON object")).alias("error_text"),
    )


def response_runs(responses: DataFrame) -> DataFrame:
    """One row per run that has responses; it started with its first one."""
    runs = responses.groupBy("run_id", "job_id", "module").agg(F.min("fetched_at").alias("started_at"))
    return runs.select("*", F.lit(None).cast("string").alias("trigger_type"), F.lit(False).alias("force_full"),
                       F.lit(None).cast("string").alias("since_header"))
