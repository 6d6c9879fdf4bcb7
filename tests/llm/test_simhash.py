import random
import re

import numpy as np
import xxhash

from tidemark.llm.simhash import _links, drop_near_copies, linked_fingerprints, mark_near_copies
from tidemark.operators.components import connected_components


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return {n: find(n) for n in nodes}


def test_marks_match_all_pairs(odd_documents):
    rows = [r for r in odd_documents.collect()]
    prints = [plain_fingerprint(r["text"]) for r in rows]
    group = plain_roots(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for row, fp in zip(rows, prints):
        if row["doc_id"] is not None:
            least[group[fp]] = min(row["doc_id"], least.get(group[fp], row["doc_id"]))
    want = sorted((r["doc_id"] or -1, f"{fp:016x}", least.get(group[fp])) for r, fp in zip(rows, prints))
    found = mark_near_copies(odd_documents).collect()
    assert sorted((r["doc_id"] or -1, r["fingerprint"], r["component_id"]) for r in found) == want
    assert sum(r["kept"] for r in found) == len(set(group.values()))
    assert drop_near_copies(odd_documents).count() == len(set(group.values()))


def test_empty_table(no_documents):
    assert mark_near_copies(no_documents).count() == 0


def near_prints(n, seed=3):
    """Random fingerprints, most of them in chains of close neighbours."""
    rng, out = random.Random(seed), []
    for _ in range(n // 5):
        out.append(value := rng.getrandbits(64))
        for _ in range(4):
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5])):
                value ^= 1 << bit
            out.append(value)
    return sorted(set(out))


def test_index_finds_every_link(spark):
    values = near_prints(600)
    want = plain_roots(values, lambda a, b: (a ^ b).bit_count() <= 3)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    frame = spark.createDataFrame([(s,) for s in signed.values()], "fp long")
    roots = {r["node"]: r["root"] for r in connected_components(linked_fingerprints(frame, 3, block_rows=32)).collect()}
    parts = lambda of: {frozenset(v for v in values if of(v) == r) for r in map(of, values)}
    assert parts(lambda v: want[v]) == parts(lambda v: roots.get(signed[v], signed[v]))


def test_block_links_form_a_forest():
    values = np.array([*range(100), 0xFFFF << 40], dtype=np.uint64)
    a, b = _links(values, values, 3)
    assert len(a) <= 2 * len(values) and 0xFFFF << 40 not in {*map(int, a), *map(int, b)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (200, 200)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
