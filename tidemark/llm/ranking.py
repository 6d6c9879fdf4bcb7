"""Ranked lexical search with an inverted index in segments.

A segment indexes some thousand documents: per term the documents that hold it, how often, and for
each block of postings the greatest frequency and the shortest document. From these follow upper
bounds of scores. A search adds up the lists with the greatest bounds first, the essential ones.
Once the lists left can't lift a new document into the best results, it only looks up documents
that may still get there, and the bounds of single blocks rule most of these out before their
postings are read. Each segment returns its best documents; the best of all segments are the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tidemark.sinks.scratch import stored

SEGMENT_TOKENS, SEGMENT_DOCUMENTS = 1 << 22, 1 << 16
BLOCK = 128
#: Items that one task ranks against a segment.
ITEMS = 500
#: Stands for a missing doc_id in the index.
MISSING = -(2**63)
INDEX = "segment string, term binary, documents long, tokens long, docs binary, counts binary, tops binary, shortest binary"

# ASCII letters in lower case, digits and all bytes beyond ASCII form terms; the rest separates them.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """A text's terms in UTF-8, in order: runs of ASCII letters and digits and of any characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []


class _Segment:
    def __init__(self) -> None:
        self.vocabulary = defaultdict()
        self.vocabulary.default_factory = self.vocabulary.__len__
        self.ids, self.lengths, self.doc_ids, self.tokens = [], [], [], 0

    def add(self, doc_id: int, terms: list[bytes]) -> None:
        self.ids.append(np.fromiter(map(self.vocabulary.__getitem__, terms), np.int64, len(terms)))
        self.lengths.append(len(terms))
        self.doc_ids.append(doc_id)
        self.tokens += len(terms)

    def full(self) -> bool:
        return self.tokens >= SEGMENT_TOKENS or len(self.lengths) == SEGMENT_DOCUMENTS

    def rows(self, name: str) -> pd.DataFrame:
        """One row per term, and one without a term for the documents: their ids and lengths."""
        lengths = np.array(self.lengths, np.int64)
        places = np.repeat(np.arange(len(lengths)), lengths)
        keys, counts = np.unique(np.concatenate(self.ids) << 16 | places, return_counts=True)
        docs, ids = (keys & 0xFFFF).astype(np.uint16), keys >> 16
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        ends = np.r_[starts[1:], len(ids)]
        # Blocks start at every 128th posting of a term.
        blocks = -(-(ends - starts) // BLOCK)
        first = np.r_[0, np.cumsum(blocks)]
        begins = np.repeat(starts - first[:-1] * BLOCK, blocks) + np.arange(first[-1]) * BLOCK
        tops, shortest = np.maximum.reduceat(counts, begins), np.minimum.reduceat(lengths[docs], begins)

        def cut(values: np.ndarray, at: np.ndarray, to: np.ndarray) -> list[bytes]:
            data, width = values.tobytes(), values.itemsize
            return [data[a:b] for a, b in zip((at * width).tolist(), (to * width).tolist())]

        rows = pd.DataFrame({
            "segment": name, "term": list(self.vocabulary), "documents": ends - starts, "tokens": 0,
            "docs": cut(docs, starts, ends), "counts": cut(counts.astype(np.uint32), starts, ends),
            "tops": cut(tops.astype(np.int64), first[:-1], first[1:]), "shortest": cut(shortest, first[:-1], first[1:]),
        })
        doc_ids = np.array(self.doc_ids, np.int64)
        rows.loc[len(rows)] = [name, None, len(lengths), int(lengths.sum()), doc_ids.tobytes(), lengths.tobytes(), None, None]
        return rows


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, number, segment = TaskContext.get().partitionId(), 0, _Segment()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            if terms := terms_of(text):
                segment.add(doc_id, terms)
                if segment.full():
                    yield segment.rows(f"{part}-{number}")
                    number, segment = number + 1, _Segment()
    if segment.lengths:
        yield segment.rows(f"{part}-{number}")


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of all documents (`doc_id`, `text`) that have a term. No document moves to another task."""
    doc_id = F.coalesce("doc_id", F.lit(MISSING)).alias("doc_id")
    return stored(docs.select(doc_id, "text").mapInPandas(_indexed, INDEX), "search-index")


class _Postings:
    """One term's list in a segment, with its parts of scores."""

    def __init__(self, row, weight: int, penalty) -> None:
        self.docs, self.counts = np.frombuffer(row.docs, np.uint16), np.frombuffer(row.counts, np.uint32)
        self.weight = weight
        self.bounds = self.score(np.frombuffer(row.tops, np.int64), penalty(np.frombuffer(row.shortest, np.int64)))
        self.bound = int(self.bounds.max())

    def score(self, counts: np.ndarray, penalties: np.ndarray) -> np.ndarray:
        counts = counts.astype(np.int64)
        return self.weight * (1_000_000_000 * counts // (1000 * counts + 20 * penalties))


def _best(lists: list[_Postings], penalties: np.ndarray, doc_ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of a segment's ``top`` documents with a score, best first, ties by doc_id."""
    lists = sorted(lists, key=lambda p: -p.bound)
    left = np.r_[np.cumsum([p.bound for p in lists][::-1])[::-1], 0]  # what the lists from here on can add
    scores, least, at = np.zeros(len(penalties), np.int64), 1, 0
    while at < len(lists) and left[at] >= least:
        p = lists[at]
        scores[p.docs] += p.score(p.counts, penalties[p.docs])
        at += 1
        if len(scores) > top and (at % 4 == 0 or at == len(lists)):
            least = max(1, int(np.partition(scores, -top)[-top]))
    alive = np.flatnonzero(scores + left[at] >= least)
    for i in range(at, len(lists)):
        p = lists[i]
        block = np.maximum(np.searchsorted(p.docs[::BLOCK], alive, side="right") - 1, 0)
        possible = scores[alive] + p.bounds[block] + left[i + 1] >= least
        alive, block = alive[possible], block[possible]
        for b in np.unique(block):  # only these blocks' postings are read
            docs = p.docs[b * BLOCK:(b + 1) * BLOCK]
            wanted = alive[block == b]
            where = np.minimum(np.searchsorted(docs, wanted), len(docs) - 1)
            hit = docs[where] == wanted
            found = wanted[hit]
            scores[found] += p.score(p.counts[b * BLOCK:(b + 1) * BLOCK][where[hit]], penalties[found])
    alive = alive[scores[alive] >= least]
    best = alive[np.lexsort((doc_ids[alive], -scores[alive]))][:top]
    return best, scores[best]


def _search(top: int):
    def ranked(key: tuple, postings: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        about = postings[postings["term"].isna()]
        if about.empty or items.empty:
            return pd.DataFrame({"item": [], "doc_id": [], "score": []})
        doc_ids, lengths = (np.frombuffer(about[c].iloc[0], np.int64) for c in ("docs", "counts"))
        documents, tokens = int(items["documents"].iloc[0]), int(items["tokens"].iloc[0])
        # In Python's whole numbers where 64 bits might not hold the product.
        small = int(lengths.max()) * 50 * documents < 2**63
        penalty = lambda n: 50 + (50 * n * documents // tokens if small else np.array([50 * int(x) * documents // tokens for x in n], np.int64))
        weights = dict(zip(items["term"].explode(), items["weight"].explode()))
        lists = {r.term: _Postings(r, int(weights[r.term]), penalty) for r in postings.itertuples() if r.term is not None and weights.get(r.term)}
        penalties, found = penalty(lengths), []
        for item, terms in zip(items["item"], items["term"]):
            best, scores = _best([lists[t] for t in terms if t in lists], penalties, doc_ids, top)
            found.append(pd.DataFrame({"item": item, "doc_id": doc_ids[best], "score": scores}))
        return pd.concat(found)

    return ranked


def rank(index: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each row of ``items`` (`item_id`, `text`): `item_id`, `rank`, `doc_id`, `score`.

    Of each distinct term of an item, a document scores more the rarer the term, the more often
    it occurs and the shorter the document. Documents without any of the terms are left out, so an
    item may have fewer results or none. Equal scores rank by doc_id, a missing one first. Items
    that repeat an item_id are ranked each on their own.
    """
    distinct_terms = F.udf(lambda text: sorted(set(terms_of(text))), ArrayType(BinaryType()))
    items = stored(items.select("item_id", F.monotonically_increasing_id().alias("item"), distinct_terms("text").alias("terms")), "search-items")
    about = index.where("term IS NULL")
    documents, tokens = about.agg(F.sum("documents"), F.sum("tokens")).first()
    if not documents:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    # Items in groups of bounded size, all terms of an item in one; each group meets each segment once.
    queries = stored(items.select("item", F.expr(f"item div {ITEMS}").alias("group"), F.explode("terms").alias("term")), "search-terms")
    held = index.join(queries.select("term").distinct(), "term", "left_semi")
    frequency = held.groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = queries.join(frequency, "term").groupBy("item", "group").agg(F.collect_list("term").alias("term"), F.collect_list(weight).alias("weight"))
    weighted = stored(weighted.withColumns({"documents": F.lit(documents), "tokens": F.lit(tokens)}), "search-items")
    groups = weighted.select("group").distinct()
    asked = about.select("segment").crossJoin(groups).join(weighted, "group").withColumnsRenamed({"segment": "_segment", "group": "_group"})
    postings = held.join(queries.select("group", "term").distinct(), "term").unionByName(about.crossJoin(groups))
    found = postings.groupBy("segment", "group").cogroup(asked.groupBy("_segment", "_group")).applyInPandas(_search(top), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    doc_id = F.when(F.col("doc_id") != MISSING, F.col("doc_id")).alias("doc_id")
    return best.join(items.select("item", "item_id"), "item").select("item_id", "rank", doc_id, "score")
