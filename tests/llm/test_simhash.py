from __future__ import annotations

import random

import pytest
import xxhash

from plandelta.llm import simhash
from plandelta.llm.components import connected_components


def brute_components(fps: list[int], ids: list, distance: int) -> list:
    root = list(range(len(fps)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if bin((fps[i] ^ fps[j]) & (2**64 - 1)).count("1") <= distance:
                root[find(i)] = find(j)
    groups = {}
    for i in range(len(fps)):
        groups.setdefault(find(i), []).append(i)
    return [min((ids[k] for k in groups[find(i)] if ids[k] is not None), default=None) for i in range(len(fps))]


def test_fingerprint_votes():
    text = "One TWOÉ three\tfour\x0bone"
    words = "one twoÉ three four one".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint_of(text) & (2**64 - 1) == want
    assert simhash.fingerprint_of("a b") & (2**64 - 1) == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint_of(None) == simhash.fingerprint_of(" \n") == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_the_same_groups_as_all_pairs(spark, distance):
    """Scattered fingerprints, chains of near ones, and one crowd that shares most bits."""
    r = random.Random(distance)
    fps = {0}
    for _ in range(60):
        x = r.getrandbits(64)
        for _ in range(4):
            fps.add(x)
            for b in r.sample(range(64), r.randint(1, 3)):
                x ^= 1 << b
    crowd = r.getrandbits(64)
    fps |= {crowd ^ (1 << a) ^ (1 << b) for a in range(24) for b in range(24, 48)}
    fps = [simhash._signed(x) for x in fps]
    nodes = spark.createDataFrame([(x,) for x in fps], "fingerprint long")
    roots = dict(connected_components(simhash.links(nodes, distance)).collect())
    assert [roots.get(x, x) for x in fps] == brute_components(fps, fps, distance)


def test_crowded_buckets_are_linked_over_midpoints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "comb", lambda n, k: 0 if k else 1)  # every bucket of three counts as full
    fps = [simhash._signed((1 << a) ^ (1 << b)) for a in range(8) for b in range(8, 12)] + [0b111 << 40]
    nodes = spark.createDataFrame([(x,) for x in fps], "fingerprint long")
    roots = dict(connected_components(simhash.links(nodes, 2)).collect())
    assert [roots.get(x, x) for x in fps] == brute_components(fps, fps, 2)


def test_near_duplicates_on_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(5, "same words here today"), (3, "same words here today"), (3, "same words here today"), (9, None), (8, ""), (7, " \n"),
            (1, long), (2, long + " end"), (None, "same words here today"), (None, "lonely"), (4, "another text altogether")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, fingerprint string, component_id int")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    fps = [simhash.fingerprint_of(t) for _, t in rows]
    want = sorted(zip([i for i, _ in rows], brute_components(fps, [i for i, _ in rows], 2)), key=str)
    assert got == want
    assert simhash.near_duplicates(docs.where("false")).count() == 0
