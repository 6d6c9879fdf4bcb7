import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.token_files import TokenFile, encode_file, read_tokens, write_tokens
from tidemark.sinks.scratch import scratch_folder


def test_any_id_can_be_read_alone():
    rng = np.random.default_rng(2)
    ids = np.concatenate([rng.integers(0, 2 ** rng.integers(1, 32, 5000)), [0, 255, 256, 65535, 65536, 2**32 - 1]]).astype(np.uint32)
    data = np.concatenate([part.view(np.uint8) for part in encode_file([7, None], [5000, 6], ids)])
    held = TokenFile(data)
    places = rng.permutation(len(ids))
    assert (held[places] == ids[places]).all() and held.starts.tolist() == [0, 5000] and held.known.tolist() == [True, False]


@pytest.mark.parametrize("file_ids", [1 << 24, 300])
def test_round_trip_in_order(spark, odd_documents, file_ids):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_tokens(odd_documents, scratch_folder(spark, "tokens-test"), vocabulary, file_ids=file_ids)
    found = sorted(read_tokens(files).collect(), key=lambda r: r["start"])
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in found]
    assert order == sorted(order) and len(found) == odd_documents.count()
    whole, at = Tokenizer.from_file(vocabulary), 0
    texts = {}
    for r in odd_documents.collect():
        texts.setdefault(r["doc_id"], []).append(whole.encode(r["text"] or "", add_special_tokens=False).ids + [0])
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        texts[r["doc_id"]].remove(ids)
        assert r["start"] == at
        at += len(ids)


def test_empty_table(spark, no_documents):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert read_tokens(write_tokens(no_documents, scratch_folder(spark, "tokens-test"), vocabulary)).count() == 0
