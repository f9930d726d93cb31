import itertools
import random

import pytest
import xxhash

from lodgeflow.llm import simhash
from lodgeflow.operators.components import connected_components
from tests.llm.rows import docs, odd_texts, prose


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_pair_within_the_radius_meets():
    masks = simhash.cover_masks(list(range(64)), 4)
    draw = random.Random(1)
    for _ in range(3000):
        differing = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not m & differing for m in masks)


@pytest.mark.parametrize("largest", [20_000, 3])
def test_groups_match_brute_force(spark, largest):
    base = prose(400, 7).split(" ")
    near = [" ".join(w if k != 13 * n else "changed" for k, w in enumerate(base)) for n in range(12)]
    texts = [*odd_texts(), *near, near[3], *(prose(60, n) for n in range(20)), "one two", "ONE\ttwo"]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    frame = docs(spark, texts)
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(frame, largest=largest).collect()}
    assert [rows[k]["fingerprint"] for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[k]["component_id"] for k in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(frame)
    assert kept.columns == frame.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_long_chains_and_empty_tables(spark):
    chain = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
    assert simhash.near_duplicates(docs(spark, ["a"]).limit(0)).count() == 0


def test_one_row_of_a_group_stays_without_unique_ids(spark):
    rows = [(None, prose(50, 1)), (None, prose(50, 2)), (4, prose(50, 2)), (4, prose(50, 2)), (5, prose(50, 3)), (5, prose(50, 4))]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted(
        [(0, prose(50, 1)), (4, prose(50, 2)), (5, prose(50, 3)), (5, prose(50, 4))])
