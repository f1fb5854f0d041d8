"""Fingerprints, and the groups they form, against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from postlens.llm import simhash
from postlens.llm.components import connected_components
from tests.llm.rows import ODD_ROWS, documents, words


def fingerprint_by_hand(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(bits, most):
    """Least node reachable over links of ``most`` or fewer bits."""
    root = {b: b for b in bits}

    def find(b):
        while root[b] != b:
            b = root[b]
        return b

    for a in bits:
        for b in bits:
            if (a ^ b).bit_count() <= most:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {b: find(b) for b in bits}


def test_fingerprints_follow_their_definition():
    for text in [t for _, t in ODD_ROWS[:6]] + [words(3, 300), "Ab cD", "ÀB c d E"]:
        assert simhash.fingerprint(text) == fingerprint_by_hand(text)


def test_links_join_all_fingerprints_within_two_bits(spark):
    draw = random.Random(4)
    bits = {0, (1 << 64) - 1, 1, 1 << 63}
    for _ in range(60):                        # chains that drift by one or two bits a step
        at = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 14)):
            bits.add(at)
            for _ in range(draw.randrange(1, 4)):
                at ^= 1 << draw.randrange(64)
    signed = np.array(sorted(bits), np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(b,) for b in signed], "bits long")
    for most in (1, 2):
        edges = simhash.near_links(prints, most)
        got = {r.node: r.component for r in connected_components(edges).collect()}
        together = {}
        for b in bits:
            b_signed = b - (1 << 64) if b >> 63 else b
            together.setdefault(got.get(b_signed, b_signed), set()).add(b)
        expected = {}
        for b, root in groups_by_hand(bits, most).items():
            expected.setdefault(root, set()).add(b)
        assert sorted(map(sorted, together.values())) == sorted(map(sorted, expected.values()))


def test_a_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(900, 901)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{k: 0 for k in range(301)}, 900: 900, 901: 900}


def test_components_name_the_least_document(spark):
    base = words(9, 4000)
    rows = [(31, base), (12, base + " more"), (40, words(10, 500)), (8, None), (9, ""),
            (50, base.upper())]
    got = {r.doc_id: r for r in simhash.near_groups(documents(spark, rows)).collect()}
    assert got[12].component_id == got[31].component_id == got[50].component_id == 12
    assert got[8].component_id == got[9].component_id == 8
    assert got[8].fingerprint == "0" * 16 and got[40].component_id == 40
    kept = simhash.drop_near_copies(documents(spark, rows))
    assert kept.columns == documents(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == [8, 12, 40]


def test_odd_rows_and_empty_table(spark):
    assert simhash.near_groups(documents(spark, ODD_ROWS)).count() == len(ODD_ROWS)
    assert simhash.near_groups(documents(spark, [])).count() == 0
