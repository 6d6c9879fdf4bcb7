"""The corpus jobs' result columns, worked out again in plain Python."""

import hashlib
import math
import os
import re
import uuid
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import queries
from tidemark.sinks.scratch import shared_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark, odd_documents):
    path = f"{shared_folder(spark)}/tests/{uuid.uuid4().hex[:12]}"
    odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"]).coalesce(1).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()}


@pytest.fixture(scope="module")
def texts(documents):
    return {doc_id: r["text"] or "" for doc_id, r in documents.items()}


def _fold(doc_id, divisor):
    return crc32(str(doc_id).encode()) % divisor


def _ids(texts, vocabulary):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    return {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in texts.items()}


def _checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    want = {(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()}
    found = queries.exact_copies(spark, folder).collect()
    assert len(found) == len(texts) and {tuple(r) for r in found} == want


def test_near_copies(spark, folder, texts):
    found = {r["doc_id"]: r for r in queries.near_copies(spark, folder).collect()}
    assert found.keys() == texts.keys() and all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in found.values())
    assert {found[i]["fingerprint"] for i in (3, 4, 5)} == {"0" * 16}
    for a in found.values():
        near = [b["doc_id"] for b in found.values() if (int(a["fingerprint"], 16) ^ int(b["fingerprint"], 16)).bit_count() <= 3]
        assert {found[i]["component_id"] for i in near} == {a["component_id"]} and a["component_id"] <= min(near)


def test_languages(spark, folder, texts):
    found = queries.languages(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in found} == {i: _fold(i, 4) == 2 for i in texts}
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: "en" if any(map(str.isalpha, t)) else "und" for i, t in texts.items()}
    assert all(0 <= r["score"] <= 1 for r in found)


def test_source_mix(spark, folder, documents, texts):
    size = {i: len(WORD.findall(t)) for i, t in texts.items()}
    words = Counter()
    for i, r in documents.items():
        words[r["source"]] += size[i]
    found = queries.source_mix(spark, folder).collect()
    assert {r["doc_id"]: (r["size"], r["source_size"]) for r in found} == {i: (size[i], words[r["source"]]) for i, r in documents.items()}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    assert math.isclose(sum({r["source"]: r["target"] for r in found}.values()), 1.5 * sum(words.values()))


def test_packed_sequences(spark, folder, texts):
    want, total = {}, 0
    for doc_id, ids in _ids(texts, "word_bpe_49k.json").items():
        total += len(ids)
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            want[doc_id, start // 2048] = (start, len(piece), _checksum(piece))
    found = queries.packed_sequences(spark, folder).collect()
    assert len(found) == len(want) and {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in found} == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in map(sorted, sequences.values()):
        ends = list(accumulate(length for _, length in pieces))
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= -(-total // 2048) + 1


def test_shuffled_shards(spark, folder, texts):
    found = queries.shuffled_shards(spark, folder).collect()
    want = {i: (len(t.encode()) + 16, crc32(t.encode())) for i, t in texts.items()}
    assert len(found) == len(want) and {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == want
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert slots.keys() == set(range(40)) and {len(s) for s in slots.values()} == {1, 2}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_files(spark, folder, texts):
    ids = _ids(texts, "byte_bpe_50k.json")
    starts = [0, *accumulate(map(len, ids.values()))]
    want = [(i, start, len(x), _checksum(x)) for start, (i, x) in zip(starts, ids.items())]
    assert sorted(tuple(r) for r in queries.token_files_round_trip(spark, folder).collect()) == want


def test_model_scores(spark, folder, texts):
    lower = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))
    tokens = {i: [w.encode().translate(lower) for w in WORD.findall(t)] + [b"\n"] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if _fold(i, 5) != 1 for w in words)
    total = sum(counts.values())
    found = {r["doc_id"]: r for r in queries.model_scores(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, words in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (_fold(i, 5) == 1, len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and -math.inf < r["score"] < 0


def test_corpus_manifest(spark, folder, documents):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: hashlib.sha256("".join(field(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")).encode()).hexdigest()
    found = queries.corpus_manifest(spark, folder).collect()
    assert {r["doc_id"]: r["leaf"] for r in found} == {i: leaf(r) for i, r in documents.items()}
    damaged = {i for i, r in documents.items() if _fold(i, 2) == 0 and "\n" in (r["text"] or "")}
    assert {r["doc_id"] for r in found if not r["verified"]} == damaged and len({r["root"] for r in found}) == 1
