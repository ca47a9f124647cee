"""Near duplicates against a brute-force version."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from lockdesk.llm import simhash
from lockdesk.llm.components import connected_components


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()
    grams = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest index reachable over pairs within 2 bits."""
    label = list(range(len(prints)))
    for _ in prints:
        for a, b in itertools.combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                label[a] = label[b] = min(label[a], label[b])
    return label


def test_fingerprints_and_groups(spark, texts):
    rng = random.Random(3)
    base = [" ".join(rng.choice("alpha Beta gamma delta EPS zeta".split()) for _ in range(n)) for n in (40, 1, 2, 300)]
    rows = [None, "", " \n\t", "Été ÉTÉ été", *base, base[0].upper(), base[3] + " tail", *base]
    want = [plain_fingerprint(t) for t in rows]
    got = {r.doc_id: r for r in simhash.near_duplicates(texts(*rows)).collect()}
    assert [got[i].fingerprint for i in range(len(rows))] == [f"{p:016x}" for p in want]
    assert [got[i].component_id for i in range(len(rows))] == groups(want)


@pytest.mark.parametrize("radius", [1, 2])
def test_every_pair_within_the_radius_is_linked(spark, radius):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(30)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in prints for k in (1, 2, 3)]
    masks = simhash.covering_masks(radius)
    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= radius:
            assert any((a ^ b) & m % 2 ** 64 == 0 for m in masks)
    signed = {simhash._signed(p): p for p in prints}
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), radius).collect()
    assert all((signed[r.src] ^ signed[r.dst]).bit_count() <= radius for r in found)
    close = {frozenset(x) for x in itertools.combinations(prints, 2) if (x[0] ^ x[1]).bit_count() <= radius}
    joined = {r.node: r.component for r in connected_components(
        spark.createDataFrame([(r.src, r.dst) for r in found], "src long, dst long")).collect()}
    for a, b in map(tuple, close):
        assert joined[simhash._signed(a)] == joined[simhash._signed(b)]


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(chain.union(spark.createDataFrame([(900, 901), (7, 7)], "src long, dst long"))).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_no_rows(spark, texts):
    assert simhash.near_duplicates(texts("a").limit(0)).count() == 0
