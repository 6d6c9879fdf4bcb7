"""Packing documents into fixed-length training sequences by bounded-space best fit.

Each task reads its documents once and keeps a fixed number of sequences open. The free lengths
of the open ones are the set bits of one number, so the tightest that still takes a piece is
found by a shift. When too many are open, the fullest closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import WORDS, encoder

SEQUENCE_LENGTH = 2048
OPEN_SEQUENCES = 4096
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenSequences:
    """The sequences of one task that still take pieces."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.free = 0  # bit f: some open sequence has room for f more
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]
        self.open = self.started = 0

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.open -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """The sequence a piece goes to and its offset there."""
        fitting = self.free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.length, self.started
            self.started += 1
        if left := free - size:
            self.by_free[left].append(number)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.length - free


def pack(
    docs: DataFrame,
    vocabulary: str,
    cut: str = WORDS,
    end_id: int = 0,
    length: int = SEQUENCE_LENGTH,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """One row per piece of a document: what it holds and where it lies.

    `doc_id`, `piece` (from 0), `start` (ids of the document before it), `length`, `ids` (four
    bytes each, little-endian), `sequence_id` and `offset`. A document is its token ids and
    `end_id`; only one longer than a sequence is cut, into full pieces and a rest. Null and
    empty texts are the end id alone. Every row is packed, also a repeated one or one without a
    doc_id; other columns are not read.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        encode, end, width = encoder(vocabulary, cut).encode, end_id.to_bytes(4, "little"), 4 * length
        sequences, first = OpenSequences(length, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            for lo in range(0, len(batch), 512):
                part, pieces, out = batch.iloc[lo : lo + 512], [], []
                for doc_id, ids in zip(part["doc_id"], encode(part["text"].tolist())):
                    ids += end
                    doc_id = None if doc_id is None else int(doc_id)
                    pieces += [(doc_id, i, at // 4, ids[at : at + width]) for i, at in enumerate(range(0, len(ids), width))]
                # Among the pieces at hand the longest go first; short ones then fill what is left.
                for doc_id, piece, start, held in sorted(pieces, key=lambda p: -len(p[3])):
                    number, offset = sequences.place(len(held) // 4)
                    out.append((doc_id, piece, start, len(held) // 4, held, first + number, offset))
                columns = dict(zip(names, zip(*out)))
                yield pd.DataFrame(columns | {"doc_id": pd.array(columns["doc_id"], dtype="Int64")})

    # Long numbers with nulls would reach Python as floats; as text they stay exact.
    return docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(packed, SCHEMA)
