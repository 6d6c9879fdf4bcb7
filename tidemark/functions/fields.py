"""The top-level fields of a JSON object in a form in which equal values are equal texts."""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Larger powers of ten are written with an exponent.
PLAIN_ZEROS = 30


class _Number(str):
    """A number's exact value as JSON text, without the zeros and signs that don't matter."""

    def __new__(cls, text: str):
        try:
            sign, digits, exponent = Decimal(text).as_tuple()
        except InvalidOperation:  # an exponent beyond all bounds stays as it was written
            return super().__new__(cls, text)
        kept = "".join(map(str, digits)).rstrip("0")
        if not kept:
            return super().__new__(cls, "0")
        exponent += len(digits) - len(kept)
        value = Decimal((sign, tuple(map(int, kept)), exponent))
        return super().__new__(cls, format(value, "f") if 0 < exponent <= PLAIN_ZEROS else str(value))


def _json(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_json(v)}" for k, v in sorted(value.items())) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return json.dumps(value)


def _characters(text: str) -> str:
    """Halves of surrogate pairs, which UTF-8 can't hold, become replacement characters."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _fields(payload: str) -> dict[str, str]:
    found = {}
    for name, value in json.loads(payload, parse_int=_Number, parse_float=_Number).items():
        is_text = isinstance(value, str) and not isinstance(value, _Number)
        found[_characters(name)] = "text:" + _characters(value) if is_text else "json:" + _json(value)
    return found


def comparable_fields(payload: Column) -> Column:
    """A map from each field's name to its value: `text:` and a string's characters, or `json:` and JSON text.

    Two values are the same JSON value exactly when their texts here are equal, however they
    were spaced, escaped or ordered, and whatever form their numbers had. Of a repeated field the
    last value counts. The payload must be a JSON object.
    """

    @F.pandas_udf("map<string,string>")
    def fields(payloads: pd.Series) -> pd.Series:
        return payloads.map(_fields)

    return fields(payload)


def shown(value: Column) -> Column:
    """A value of `comparable_fields` for readers: NULL when it is absent or a JSON null."""
    return F.when(value != "json:null", F.substring(value, 6, 2**31 - 1))
