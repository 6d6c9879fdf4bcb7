"""Scoring texts with an interpolated modified Kneser-Ney model of any order from 2 on.

The model is counted in Spark over every training text. Words are 64-bit hashes, numbered in
their order. Runs of two words up to the model's order lie in files of sorted hashes, one file
for each bucket of words before the last. So a run, what it follows and its shorter ends share a
bucket, and one shuffle of the longest runs gives their counts. Words that would crowd a bucket are
marked as frequent: what follows one is spread by both words, and runs that end with two of them
are spread by all their words, with one more shuffle for each shorter length. So no bucket grows
with the corpus. Workers memory-map those files, so a model larger than their memory costs page
reads, not heap.

    p(w | u v) = max(c(u v w) - D(c), 0) / c(u v) + back(u v) * p(w | v)

The shorter runs have the same form, with the number of different words before them in place of
counts. p(w) shares what it discounts evenly among all words and one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.files import mapped, write_arrays
from tidemark.sinks.scratch import scratch_folder, stored

#: A-Z to a-z; every other byte stays.
_LOWER = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))
#: Hash of what can't be a word: the end of a text.
END = np.uint64(xxhash.xxh64_intdigest(b"\n"))
#: Tokens that a task counts or scores at once, and tokens that one model file is planned for.
BATCH_TOKENS = 1 << 21
BUCKET_TOKENS = 1 << 21
#: Set in the number of a word that alone fills a quarter of a file, and of what stands before a text.
FREQUENT = np.uint64(1 << 63)
#: Tables that a worker keeps mapped; systems allow some 65,000 maps.
OPEN_TABLES = 1 << 14


def _tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's lower-case words and its end."""
    words = (text or "").encode().translate(_LOWER).split()
    return np.append(np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)), END)


def _runs(words: np.ndarray, lengths: list[int], order: int, start: int) -> list[np.ndarray]:
    """For each token of several texts the `order` words that end with it; `start` stands before a text."""
    place = np.arange(len(words)) - np.repeat(np.cumsum([0, *lengths[:-1]]), lengths)
    return [np.where(place >= back, np.roll(words, back), np.uint64(start)) for back in range(order - 1, -1, -1)]


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ first >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _key(run: list[np.ndarray]) -> np.ndarray:
    """One hash for the words of each run; runs of any length can share a table."""
    key = np.ones(len(run[-1]), np.uint64)  # from 0, runs of word 0 would all have one hash
    for word in reversed(run):
        key = _pair(word, key)
    return key


def _slot(key: np.ndarray, buckets: int) -> np.ndarray:
    return ((key >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)


def _both_frequent(run: list[np.ndarray]) -> np.ndarray:
    """Whether the last two words are frequent."""
    return run[-2] & run[-1] >= FREQUENT


def _bucket(run: list[np.ndarray], buckets: int) -> np.ndarray:
    spread = np.where(_both_frequent(run), _key(run), _key(run[-2:]))
    return _slot(np.where(run[-2] >= FREQUENT, spread, _key(run[-2:-1])), buckets)


def _groups(slots: np.ndarray, *within: np.ndarray) -> list[np.ndarray]:
    """Positions of each slot's members, ordered by `within`, the last first."""
    order = np.lexsort((*within, slots)) if within else np.argsort(slots, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(slots[order])) + 1) if len(order) else []


def _in_batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Tokens of whole texts, about BATCH_TOKENS at a time, with the rows' first column."""
    ids, held, size = [], [], 0
    for batch in batches:
        for row_id, text in zip(batch.iloc[:, 0], batch["text"]):
            ids.append(row_id)
            held.append(_tokens(text))
            size += len(held[-1])
            if size >= BATCH_TOKENS:
                yield ids, held
                ids, held, size = [], [], 0
    if held:
        yield ids, held


def _packed(columns: list[np.ndarray]) -> bytes:
    """Equally long columns of whole numbers, compressed byte by byte: high bytes take next to nothing."""
    planes = np.ascontiguousarray(np.stack([c.astype(np.uint64) for c in columns]).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(parts: pd.DataFrame, columns: int) -> list[np.ndarray]:
    """The columns of all parts, one part after another."""
    found = []
    for data, size in zip(parts["data"], parts["size"]):
        planes = np.frombuffer(pa.decompress(data, 8 * columns * size, codec="zstd", asbytes=True), np.uint8)
        found.append(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).reshape(columns, size))
    return list(np.concatenate(found, axis=1))


def _totals(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, ascending, and the sums of the values for each."""
    found, where = np.unique(keys, return_inverse=True)
    return found, *(np.bincount(where, v, len(found)).astype(np.int64) for v in values)


def _write_table(folder: str, keys: np.ndarray, *values: np.ndarray) -> str:
    """Write a file that finds the values of a hash, in about seven bytes a hash.

    The top 16 bits of a hash are where it stands; the other 48 are kept. Most hashes share
    their values with many others, so each set of values is kept once and numbered, the
    commonest first. Numbers from 255 on are kept apart.
    """
    order = np.argsort(keys)
    keys = keys[order]
    _, at, where, times = np.unique(_key([v.astype(np.uint64) for v in values]), return_index=True, return_inverse=True, return_counts=True)
    common = np.argsort(-times, kind="stable")
    rank = np.empty(len(common), np.int64)
    rank[common] = np.arange(len(common))
    number = rank[where][order]
    rare = np.flatnonzero(number > 254)
    arrays = [
        np.stack([v[at[common]] for v in values]).astype(np.int64),
        rare,
        number[rare],
        np.append(np.searchsorted(keys, np.arange(1 << 16, dtype=np.uint64) << np.uint64(48)), len(keys)).astype(np.uint32),
        keys.astype(np.uint32),
        (keys >> np.uint64(32)).astype(np.uint16),
        np.minimum(number, 255).astype(np.uint8),
    ]
    return write_arrays(folder, [np.array([len(keys), len(rare), len(common), len(values)]), *arrays])


class _Table:
    """A file of `_write_table`, memory-mapped."""

    def __init__(self, path: str):
        data = mapped(path)
        size, rare, kinds, self.width = data[:32].view(np.int64).tolist()
        parts, at = [], 32
        for kind, n in ((np.int64, kinds * self.width), (np.int64, rare), (np.int64, rare), (np.uint32, (1 << 16) + 1), (np.uint32, size), (np.uint16, size), (np.uint8, size)):
            end = at + n * np.dtype(kind).itemsize
            parts.append(data[at:end].view(np.ndarray).view(kind))
            at = end
        self.values, self.rare, self.rare_numbers, self.starts, self.low, self.middle, self.numbers = parts
        self.values = self.values.reshape(self.width, -1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """A row for each value, with 0 for hashes that aren't there."""
        top, rest, last = (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), len(self.low) - 1
        kept = lambda at: self.middle[at].astype(np.uint64) << np.uint64(32) | self.low[at]
        at, size = self.starts[top].astype(np.int64), self.starts[top + 1].astype(np.int64)
        size -= at
        while size.any():
            half = size >> 1
            below = (size > 0) & (kept(np.minimum(at + half, last)) < rest)
            at += np.where(below, half + 1, 0)
            size = np.where(below, size - half - 1, half)
        at = np.minimum(at, last)
        here = np.flatnonzero((kept(at) == rest) & (at >= self.starts[top]) & (at < self.starts[top + 1]))
        number = self.numbers[at[here]].astype(np.int64)
        rare = np.flatnonzero(number == 255)
        number[rare] = self.rare_numbers[np.searchsorted(self.rare, at[here[rare]])]
        found = np.zeros((self.width, len(keys)), np.int64)
        found[:, here] = self.values[:, number]
        return found


@lru_cache(maxsize=OPEN_TABLES)
def _table(path: str) -> _Table:
    return _Table(path)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, held in _in_batches(batches):
        words, n = np.unique(np.concatenate(held), return_counts=True)
        yield pd.DataFrame({"word": words.view(np.int64), "n": n})


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """What counts of 0, 1, 2 and 3 or more lose, from how many things were counted 1 to 4 times."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    rest = [k - (k + 1) * y * b / a if a else k * 0.5 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return 0.0, *(min(max(d, 0.1 * k), 0.9 * k) for k, d in enumerate(rest, 1))


def _times(n: np.ndarray) -> list[int]:
    """How many of the counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(n, 5), minlength=6)[1:5].tolist()


@dataclass(frozen=True)
class Vocabulary:
    """All words of the training texts, numbered in order of their hashes."""

    files: tuple[str, ...]  # in order of word hash: hashes, counts
    bounds: tuple[int, ...]  # the least word hash of each file
    starts: tuple[int, ...]  # the number of each file's first word
    size: int  # also the number of every unknown word; the next one stands before a text
    often: float  # frequent words occur more often


@dataclass(frozen=True)
class Model:
    """Where a model lies, and the few numbers that hold for all of it."""

    order: int
    words: Vocabulary
    befores: tuple[str, ...]  # for each file of words, how many different words come before each
    runs: tuple[str, ...]  # a table for each bucket: counts of runs
    spread_runs: tuple[tuple[str, ...], ...]  # for each length below the order: runs that end with two frequent words, by their own hash
    contexts: tuple[str, ...]  # a table for each bucket: what follows a run, in all and by count
    spread_contexts: tuple[str, ...]  # the same for runs that end with a frequent word, by their own hash
    discounts: tuple[tuple[float, ...], ...]  # of single words, pairs and so on
    pairs: int
    unknown: float  # p(w) of a word never seen
    tokens: int

    @property
    def vocabulary(self) -> int:
        return self.words.size


class _Words:
    """A vocabulary as a worker sees it."""

    def __init__(self, words: Vocabulary):
        self.words, self.files = words, [mapped(path).view(np.int64).reshape(2, -1) for path in words.files]

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of ascending signed hashes."""
        number, n = np.full(len(tokens), self.words.size, np.uint64), np.zeros(len(tokens), np.int64)
        file = np.searchsorted(self.words.bounds, tokens, "right") - 1
        for i in np.unique(file[file >= 0]):
            keys, counts = self.files[i]
            here = np.flatnonzero(file == i)
            at = np.minimum(np.searchsorted(keys, tokens[here]), len(keys) - 1)
            known = keys[at] == tokens[here]
            number[here[known]], n[here[known]] = self.words.starts[i] + at[known], counts[at[known]]
        return np.where(n > self.words.often, number | FREQUENT, number), n


@lru_cache(maxsize=1)
def _words(words: Vocabulary) -> _Words:
    return _Words(words)


def train(docs: DataFrame, order: int = 3) -> Model:
    """Count the model over the whole `text` of every row; null counts as empty.

    Each word's chance depends on the `order - 1` words before it.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    texts = docs.select(F.lit(0).alias("id"), "text")
    counted = stored(texts.mapInPandas(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, vocabulary = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    buckets = tokens // BUCKET_TOKENS + 1
    folder = scratch_folder(spark, "word-runs")

    def write_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if held:
            rows = pd.concat(held).sort_values("word")
            word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
            path = write_arrays(f"{folder}-words", [word, n])
            yield pd.DataFrame({"least": [int(word[0])], "size": [len(word)], "path": [path]})

    # A file holds about a million words, which a task sorts in memory.
    by_word = counted.repartitionByRange(vocabulary // (1 << 20) + 1, "word")
    files = sorted(stored(by_word.mapInPandas(write_words, "least long, size long, path string"), "word-files").collect())
    starts = np.cumsum([0, *(r["size"] for r in files)]).tolist()
    words = Vocabulary(tuple(r["path"] for r in files), tuple(r["least"] for r in files), tuple(starts[:-1]), vocabulary, BUCKET_TOKENS / 4)

    def count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, held in _in_batches(batches):
            distinct, where = np.unique(np.concatenate(held).view(np.int64), return_inverse=True)
            run = _runs(_words(words).find(distinct)[0][where], [len(x) for x in held], order, vocabulary + 1 | int(FREQUENT))
            _, at, n = np.unique(_key(run), return_index=True, return_counts=True)
            run = [word[at] for word in run]
            bucket = _bucket(run, buckets)
            rows = [(int(bucket[own[0]]), len(own), _packed([*(word[own] for word in run), n[own]])) for own in _groups(bucket, *run[:-1])]
            yield pd.DataFrame(rows, columns=["bucket", "size", "data"])

    def merge_runs(parts: pd.DataFrame, length: int) -> pd.DataFrame:
        """Write a bucket's files; return them with how often counts occur, and what other files need."""
        *run, n = _unpacked(parts, length + 1)
        runs, contexts, times, rows = [], [], np.zeros((order - 1, 4), np.int64), []

        def send(kind: str, slots: np.ndarray, columns: list[np.ndarray]) -> None:
            rows.extend((kind, int(slots[at[0]]), len(at), _packed([x[at] for x in columns]), None, None) for at in _groups(slots))

        while len(run) > 1 and len(n):
            keys, at, where = np.unique(_key(run), return_index=True, return_inverse=True)
            n = np.bincount(where, n).astype(np.int64)
            run = [word[at] for word in run]
            runs.append((keys, n))
            times[len(run) - 2] = _times(n)
            spread = run[-2] >= FREQUENT
            context = _key(run[:-1])
            for own, apart in ((~spread, False), (spread, True)):
                if own.any():
                    c = n[own]
                    found = _totals(context[own], c, c == 1, c == 2, c > 2)
                    if apart:
                        send("context", _slot(found[0], buckets), found)
                    else:
                        contexts.append(found)
            run, n = run[1:], np.ones(len(n))
            if len(run) > 1:
                # Other buckets have longer runs with the same end.
                apart = _both_frequent(run)
                ends = [word[apart] for word in run]
                keys, at, n = np.unique(_key(ends), return_index=True, return_counts=True)
                send("run", _slot(keys, buckets), [*(word[at] for word in ends), n])
                run, n = [word[~apart] for word in run], np.ones(len(apart) - len(ends[0]))
        if len(run) == 1:
            word, befores = _totals(run[0] & ~FREQUENT, n)
            send("word", np.searchsorted(starts, word, "right") - 1, [word, befores])
        tables = [_write_table(folder, *map(np.concatenate, zip(*found))) if found else "" for found in (runs, contexts)]
        rows.append(("bucket", int(parts["bucket"].iloc[0]), 0, None, tables, times.ravel()))
        return pd.DataFrame(rows, columns=["kind", "slot", "size", "data", "paths", "times"])

    def merge_rest(parts: pd.DataFrame) -> pd.DataFrame:
        """Write how many words come before each word of a file, or the contexts that end with a frequent one."""
        kind, slot = parts["kind"].iloc[0], int(parts["slot"].iloc[0])
        if kind == "word":
            word, n = _unpacked(parts, 2)
            befores = np.bincount((word - np.uint64(starts[slot])).astype(np.int64), n, starts[slot + 1] - starts[slot]).astype(np.int64)
            path, times = write_arrays(f"{folder}-words", [befores]), [*_times(befores), int((befores > 2).sum()), int(befores.sum())]
        else:
            path, times = _write_table(folder, *_totals(*_unpacked(parts, 5))), []
        return pd.DataFrame({"kind": [kind], "slot": [slot], "path": [path], "times": [times]})

    parts = texts.mapInPandas(count_runs, "bucket long, size long, data binary")
    schema = "kind string, slot long, size long, data binary, paths array<string>, times array<long>"
    merged, tables = [], []
    for length in range(order, 1, -1):
        merged.append(stored(parts.groupBy("bucket").applyInPandas(lambda parts: merge_runs(parts, length), schema), "run-counts"))
        tables.append({r["slot"]: r for r in merged[-1].where("kind = 'bucket'").select("slot", "paths", "times").collect()})
        parts = merged[-1].where("kind = 'run'").select(F.col("slot").alias("bucket"), "size", "data")
    rest = reduce(DataFrame.unionAll, merged).where("kind in ('word', 'context')").select("kind", "slot", "size", "data").groupBy("kind", "slot")
    rest = stored(rest.applyInPandas(merge_rest, "kind string, slot long, path string, times array<long>"), "word-befores").collect()
    befores, apart = ({r["slot"]: r for r in rest if r["kind"] == kind} for kind in ("word", "context"))

    one, two, three, four, more, pairs = np.sum([r["times"] for r in befores.values()], axis=0).tolist() if befores else [0] * 6
    times = np.sum([np.zeros(4 * order - 4, np.int64), *(r["times"] for found in tables for r in found.values())], axis=0).reshape(-1, 4).tolist()
    discounts = tuple(_discounts(*n) for n in ([one, two, three, four], *times))
    lost = sum(d * n for d, n in zip(discounts[0][1:], (one, two, more)))
    paths = lambda found, kind: tuple(found[b]["paths"][kind] if b in found else "" for b in range(buckets))
    return Model(
        order=order,
        words=words,
        befores=tuple(befores[i]["path"] for i in range(len(files))),
        runs=paths(tables[0], 0),
        spread_runs=tuple(paths(found, 0) for found in reversed(tables[1:])),
        contexts=paths(tables[0], 1),
        spread_contexts=tuple(apart[b]["path"] if b in apart else "" for b in range(buckets)),
        discounts=discounts,
        pairs=pairs,
        unknown=lost / pairs / (vocabulary + 1) if pairs else 1.0,
        tokens=tokens,
    )


class _Scorer:
    """A model as a worker sees it: memory-mapped sorted arrays."""

    def __init__(self, model: Model):
        self.model = model
        self.befores = [mapped(path).view(np.int64) for path in model.befores]

    def _alone(self, words: np.ndarray) -> np.ndarray:
        """p(w) of ascending word numbers."""
        own = np.full(len(words), self.model.unknown)
        ends = np.searchsorted(words, np.array([*self.model.words.starts, self.model.words.size], dtype=np.uint64))
        for befores, start, lo, hi in zip(self.befores, self.model.words.starts, ends, ends[1:]):
            n = befores[(words[lo:hi] - np.uint64(start)).astype(np.int64)]
            own[lo:hi] += (n - np.array(self.model.discounts[0])[np.minimum(n, 3)]) / self.model.pairs
        return own

    def _chances(self, run: list[np.ndarray], chance: np.ndarray) -> np.ndarray:
        """Each last word's chance after the words before it; `chance` is the one it has alone."""
        chance, model, buckets = chance.copy(), self.model, len(self.model.runs)

        def look_up(found: np.ndarray, paths: tuple[str, ...], keys: np.ndarray, which: np.ndarray) -> None:
            """Fill in what tables sorted by their keys' own hashes hold."""
            at = np.flatnonzero(which)
            slots = _slot(keys[at], buckets)
            for own in _groups(slots):
                if path := paths[slots[own[0]]]:
                    found[:, at[own]] = _table(path).find(keys[at[own]])

        spread, both = run[-2] >= FREQUENT, _both_frequent(run)
        bucket = _bucket(run, buckets)
        groups = _groups(bucket)
        for length in range(2, model.order + 1):
            keys, context = _key(run[-length:]), _key(run[-length:-1])
            count, after = np.zeros((1, len(keys)), np.int64), np.zeros((4, len(keys)), np.int64)
            elsewhere = both & (length < model.order)
            for own in groups:
                if (path := model.runs[bucket[own[0]]]) and len(here := own[~elsewhere[own]]):
                    count[:, here] = _table(path).find(keys[here])
                if (path := model.contexts[bucket[own[0]]]) and len(here := own[~spread[own]]):
                    after[:, here] = _table(path).find(context[here])
            if length < model.order:
                look_up(count, model.spread_runs[length - 2], keys, both)
            look_up(after, model.spread_contexts, context, spread)
            count = count[0]
            discounts = np.array(self.model.discounts[length - 1])
            left = np.maximum(count - discounts[np.minimum(count, 3)], 0) + discounts[1:] @ after[1:] * chance
            chance = np.where(after[0] > 0, left / np.maximum(after[0], 1), chance)
        return chance

    def score(self, held: list[np.ndarray]) -> pd.DataFrame:
        lengths = [len(x) for x in held]
        starts = np.cumsum([0, *lengths[:-1]])
        distinct, where = np.unique(np.concatenate(held).view(np.int64), return_inverse=True)
        word, n = _words(self.model.words).find(distinct)
        numbers, at = np.unique(word & ~FREQUENT, return_inverse=True)
        run = _runs(word[where], lengths, self.model.order, self.model.words.size + 1 | int(FREQUENT))
        chance = self._chances(run, self._alone(numbers)[at][where])
        base = np.log10((n + 0.5) / (self.model.tokens + 0.5 * (self.model.vocabulary + 1)))
        return pd.DataFrame(
            {
                "n_tokens": lengths,
                "n_known": np.add.reduceat((n > 0).astype(np.int64)[where], starts),
                "base_score": np.add.reduceat(base[where], starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            }
        )


@lru_cache(maxsize=1)
def _scorer(model: Model) -> _Scorer:
    return _Scorer(model)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """`doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` of every row's whole text.

    A text is its words in lower case (A-Z only) and its end. `score` is the model's log10
    probability, `base_score` that of smoothed word frequencies, `n_known` counts tokens seen in
    training. Null and empty texts are their end alone. Rows repeat as they do in the input;
    other columns are not read. A model without training texts gives every token the same chance.
    """

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, held in _in_batches(batches):
            found = _scorer(model).score(held)
            found.insert(0, "doc_id", pd.array([None if pd.isna(i) else int(i) for i in ids], dtype="Int64"))
            found["perplexity"] = 10 ** (-found["score"] / found["n_tokens"])
            yield found

    # Long numbers with nulls would reach Python as floats; as text they stay exact.
    rows = docs.select(F.col("doc_id").cast("string"), "text")
    return rows.mapInPandas(scored, "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double")
