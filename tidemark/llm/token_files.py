"""Token-id files with random access, as directly addressable codes.

An id is cut into bytes, the lowest first. Level 0 holds the first byte of every id, and a
bitmap tells whose value goes on. Level 1 holds the next byte of those only, and so forth. How
many bits are set before a place says where an id continues; a directory has that count for
every 64-bit word. So any id can be read alone, without decoding a block around it.

File layout, all numbers little-endian 64-bit unless stated:
    documents, ids, levels, then the length of each level
    document ids; one byte each, 1 where there is a document id; first id of each document
    for each level: its bytes, padded to 8; its bitmap; its directory (32-bit), padded to 8
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.files import mapped, write_arrays
from tidemark.llm.tokens import SPACED_WORDS, encoder
from tidemark.sinks.scratch import stored

#: Ids after which a task starts another file, and ids decoded at once.
FILE_IDS = 1 << 24
READ_IDS = 1 << 20


def _padded(array: np.ndarray) -> np.ndarray:
    data = array.view(np.uint8)
    return np.concatenate([data, np.zeros(-len(data) % 8, dtype=np.uint8)])


def encode_file(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> list[np.ndarray]:
    """The parts of a file that holds `ids`, of which each document has `lengths`."""
    levels, parts, rest = [], [], ids.astype(np.uint32)
    while not levels or len(rest):
        levels.append(len(rest))
        more = rest > 255
        bits = _padded(np.packbits(more, bitorder="little")).view(np.uint64)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.uint32)[:-1]]).astype(np.uint32)
        parts += [_padded(rest.astype(np.uint8)), bits, _padded(before)]
        rest = rest[more] >> 8
    known = np.array([i is not None for i in doc_ids], dtype=np.uint8)
    starts = np.cumsum([0, *lengths], dtype=np.int64)[:-1]
    head = np.array([len(doc_ids), len(ids), len(levels), *levels], dtype=np.int64)
    return [head, np.array([i or 0 for i in doc_ids], dtype=np.int64), _padded(known), starts, *parts]


class TokenFile:
    """Reads documents and single ids from the bytes of a file."""

    def __init__(self, data: np.ndarray):
        self._data, self._at = data, 0
        documents, self.n_ids, levels = self._next(np.int64, 3).tolist()
        sizes = self._next(np.int64, levels).tolist()
        self.doc_ids = self._next(np.int64, documents)
        self.known = self._next(np.uint8, documents).astype(bool)
        self.starts = self._next(np.int64, documents)
        self._levels = []
        for size in sizes:
            words = -(-size // 64)
            self._levels.append((self._next(np.uint8, size), self._next(np.uint64, words), self._next(np.uint32, words)))

    def _next(self, kind: type, count: int) -> np.ndarray:
        size = np.dtype(kind).itemsize * count
        found = self._data[self._at : self._at + size].view(kind)
        self._at += size + -size % 8
        return found

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """The ids at any places of the file."""
        found, who, at = np.zeros(len(places), dtype=np.uint32), np.arange(len(places)), np.asarray(places)
        for depth, (chunks, bits, before) in enumerate(self._levels):
            found[who] |= chunks[at].astype(np.uint32) << np.uint32(8 * depth)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            more = word >> bit & np.uint64(1) == 1
            rank = before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            who, at = who[more], rank[more].astype(np.int64)
        return found


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, cut: str = SPACED_WORDS, end_id: int = 0, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode every text and write the ids to `folder` in ascending order of doc_id.

    Returns the list of files in order: `path`, `n_documents`, `n_ids` and `start`, the ids in
    all files before. Each document ends with `end_id`; null and empty texts are that id alone.
    Rows without a doc_id come first, and rows with equal ones stand side by side, each a
    document. An empty table gives no file. Other columns are not read.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(vocabulary, cut).encode, end_id.to_bytes(4, "little")
        task, number, doc_ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def flushed() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            path = write_arrays(folder, encode_file(doc_ids, [len(x) // 4 for x in held], ids))
            return pd.DataFrame({"task": [task], "number": [number], "path": [path], "n_documents": [len(held)], "n_ids": [len(ids)]})

        for batch in batches:
            for lo in range(0, len(batch), 512):
                part = batch.iloc[lo : lo + 512]
                for missing, doc_id, ids in zip(part["missing"], part["doc_id"], encode(part["text"].tolist())):
                    doc_ids.append(None if missing else int(doc_id))
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= file_ids:
                        yield flushed()
                        number, doc_ids, held, size = number + 1, [], [], 0
        if held:
            yield flushed()

    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(doc_id.isNull().alias("missing"), F.coalesce(doc_id, F.lit(0)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # The text's hash parts rows that share a doc_id, however many there are.
    order = [F.desc("missing"), F.asc("doc_id"), F.xxhash64("text").asc()]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    files = stored(ordered.mapInPandas(write, "task long, number long, path string, n_documents long, n_ids long"), "token-files")
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_documents", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document in the files: `doc_id`, `start` (ids of all documents before it), `ids` (four bytes each)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first in zip(batch["path"], batch["start"]):
                held = TokenFile(mapped(path))
                ends = np.append(held.starts[1:], held.n_ids)
                lo = 0
                while lo < len(ends):
                    hi = max(lo + 1, int(np.searchsorted(ends, held.starts[lo] + READ_IDS, "right")))
                    base = int(held.starts[lo])
                    ids = held[np.arange(base, ends[hi - 1])].astype("<u4").tobytes()
                    spans = zip((held.starts[lo:hi] - base) * 4, (ends[lo:hi] - base) * 4)
                    doc_ids = pd.array(held.doc_ids[lo:hi].tolist(), dtype="Int64")
                    doc_ids[~held.known[lo:hi]] = pd.NA
                    yield pd.DataFrame({"doc_id": doc_ids, "start": held.starts[lo:hi] + first, "ids": [ids[a:b] for a, b in spans]})
                    lo = hi

    # A number given keeps Spark from merging these few, tiny rows into one task.
    return files.select("path", "start").repartition(max(1, files.count()), "path").mapInPandas(read, "doc_id long, start long, ids binary")
