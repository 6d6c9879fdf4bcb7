import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.packing import OpenSequences, pack
from tidemark.llm.tokens import SPACED_WORDS, WORDS, Encoder

ODD_TEXTS = [
    "", " ", "a  b", "one\n\ntwo \n three", "tab\tand\x1cgroup\x1d mark", "non\xa0breaking \xa0 space\x85next", "it's we'll  don't",
    "é ́x", "x<|endoftext|>y <|endoftext|>", "ΑΣ ΣΑΣ", " wide　space 　", "12 345,6!?  ", "\n \n", "🌊🌊 wave",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize(("name", "cut"), [("word_bpe_49k.json", WORDS), ("byte_bpe_50k.json", SPACED_WORDS)])
def test_word_by_word_ids_equal_whole_text_ids(folder, name, cut, spark, data_dir):
    texts = ODD_TEXTS + [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    whole = Tokenizer.from_file(f"{folder}/{name}").encode_batch(texts, add_special_tokens=False)
    found = Encoder(f"{folder}/{name}", cut).encode(texts)
    for text, a, b in zip(texts, found, whole):
        assert np.frombuffer(a, "<u4").tolist() == b.ids, text


def test_fullest_sequence_closes_first():
    sequences = OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 4)] == [(0, 0), (1, 0), (0, 6)]
    assert [sequences.place(n) for n in (8, 9, 2, 1)] == [(2, 0), (3, 0), (2, 8), (1, 7)]


def test_packing_is_whole_and_gapless(odd_documents, no_documents, folder):
    rows = pack(odd_documents, f"{folder}/word_bpe_49k.json", length=256).collect()
    whole = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect() if r["doc_id"] != 2}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for doc_id in set(texts) - {None}:
        own = sorted(pieces[doc_id], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == whole.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert all(r["length"] == 256 for r in own[:-1]) and [r["start"] for r in own] == [256 * i for i in range(len(own))]
    assert len(pieces[2]) == 2 and len(pieces[None]) == 2
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert pack(no_documents, f"{folder}/word_bpe_49k.json").count() == 0
