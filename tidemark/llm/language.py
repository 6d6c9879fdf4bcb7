"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent character n-grams (one to three letters,
words padded with a space), counted over every labelled text. A document gets such a list of its
own; its distance to a language adds up how far each of its n-grams is out of place there, and
the nearest language wins.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.rows import unpacked

PROFILE_SIZE = 300
UNKNOWN = "und"
SPACE = 32
#: Characters counted at once: bounds the memory of one long text or of many short ones.
SPAN = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space when it isn't a letter."""
    chars = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else SPACE for c in chars], dtype=np.int64)


def _counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, ascending, and how often each occurs."""
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    codes = codes[np.concatenate([[True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)])]
    found, times = [], []
    for lo in range(0, len(codes), SPAN):
        one = codes[lo : lo + SPAN + 2]
        two = one[:-1] << 21 | one[1:]
        three = two[:-1] << 21 | one[2:]
        own = one[:SPAN]
        grams, n = np.unique(np.concatenate([own[own != SPACE], two[:SPAN], three[:SPAN]]), return_counts=True)
        found.append(grams)
        times.append(n)
    return (found[0], times[0]) if len(found) == 1 else _added(found, times)


def _added(found: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    grams, where = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(where, np.concatenate(times)).astype(np.int64)


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> pd.DataFrame:
    """`lang`, `place` (from 0) and `gram` of each language's profile, from all rows of `text`, `lang`.

    Rows without a text or a label are left out. Equal counts rank by code point. The result
    has at most `size` rows a language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found, times, waiting, length = [], [], [], 0
                for i, text in enumerate(texts):
                    waiting.append(text)
                    length += len(text)
                    if length >= SPAN or i == len(texts) - 1:
                        grams, n = _counts(" ".join(waiting))
                        found.append(grams)
                        times.append(n)
                        waiting, length = [], 0
                grams, n = _added(found, times)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    counted = labelled.where("text is not null and lang is not null").select("text", "lang").mapInPandas(count, "lang string, gram long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    ranked = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", place).where(F.col("place") < size)
    rows = ranked.select("lang", "place", "gram").orderBy("lang", "place").collect()
    return pd.DataFrame(rows, columns=["lang", "place", "gram"])


def identify(text: Column, profiles: pd.DataFrame, size: int = PROFILE_SIZE) -> Column:
    """A struct of `lang` and `score` for a text.

    `score` is 1 when the text's n-grams stand just where the profile has them and 0 when none
    is there. A null text, one without letters, or a lack of profiles give `und` and 0; of
    equally near languages the first in code-point order wins.
    """
    langs = sorted(profiles["lang"].unique())
    known = np.unique(profiles["gram"].to_numpy(dtype=np.int64))
    places = np.full((len(langs), len(known) + 1), -1, dtype=np.int64)
    rows = profiles["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(dtype=np.int64)
    places[rows, np.searchsorted(known, profiles["gram"].to_numpy(dtype=np.int64))] = profiles["place"]

    def nearest(value: str | None) -> tuple[str, float]:
        grams, n = _counts(value or "")
        if not langs or not len(grams) or grams[-1] == SPACE:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-n, kind="stable")[:size]]
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        there = places[:, np.where(known[at] == top, at, len(known))]
        distance = np.where(there < 0, size, np.abs(there - np.arange(len(top)))).sum(axis=1)
        best = int(distance.argmin())
        return langs[best], 1 - float(distance[best]) / (size * len(top))

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return predicted(text)


def keep_languages(docs: DataFrame, languages: Collection[str], least_score: float = 0.0) -> DataFrame:
    """The rows whose text is in one of ``languages`` with at least this score, with their columns.

    Profiles come from the table's own labelled rows. Null texts and texts without letters go.
    When no row has a label to learn from, every text with letters stays.
    """

    @F.pandas_udf("boolean")
    def has_letters(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, text or "")) for text in texts], dtype=bool)

    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    profiles, text = learn_profiles(docs), F.col("text")
    found = docs.select(row.alias("doc"), (has_letters(text) if profiles.empty else identify(text, profiles)).alias("found"))
    if profiles.empty:
        return unpacked(found.where("found"))
    return unpacked(found.where(F.col("found.lang").isin(*languages) & (F.col("found.score") >= least_score)))
