import os
import random
from itertools import combinations

import pytest
import xxhash

from corpora import WORD, frame, prose
from tessera.llm import simhash_dedup
from tessera.llm.components import connected_groups


def fingerprint(text, size=3):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Least id reachable from each id, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in prints}


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "one two"), (7, "Éa b É " * 9), (8, prose(1, 30000))]
    for k in range(25):
        base = prose(100 + k, 400).split(" ")
        for copy in range(6):
            words = list(base)
            for _ in range(copy):
                words[rng.randrange(len(words))] = "zz"
            rows.append((1000 - 10 * k - copy, " ".join(words)))
    prints = {i: fingerprint(t) for i, t in rows}
    got = simhash_dedup.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == groups(prints, 3)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_links_join_all_fingerprints_within_the_radius(spark, radius):
    rng = random.Random(radius)
    values = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        values |= {centre} | {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))}) for _ in range(12)}
    signed = {v - 2**64 if v >= 2**63 else v: v for v in values}
    rows = [(v,) for v in signed]
    links = simhash_dedup.close_fingerprints(spark.createDataFrame(rows, "fingerprint long"), radius)
    found = {r.node: r.root for r in connected_groups(links, "a", "b").collect()}
    expected = groups(signed, radius)
    assert {v: found.get(v, v) for v in signed} == expected


def test_odd_tables(spark):
    assert simhash_dedup.near_duplicate_groups(frame(spark, [])).collect() == []
    rows = [(None, "a", 1, 2), (2, "a", 3, 4), (2, "a", 3, 4)]
    got = simhash_dedup.near_duplicate_groups(frame(spark, rows, "doc_id long, text string, id int, root int")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 2), (2, 2), (2, 2)]


def test_hexadecimal_fingerprints_of_the_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    prints = {r.doc_id: fingerprint(r.text) for r in docs}
    got = simhash_dedup.run_simhash_groups(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", root) for i, root in groups(prints, 3).items()}


def test_long_chains_connect(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100), (None, 3), (200, 150)]
    got = connected_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.root for r in got} == {**{i: 0 for i in range(61)}, 200: 150, 150: 150} and len(got) == 63
