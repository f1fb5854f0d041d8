"""Groups of near copies against a comparison of all pairs, and the split that keeps them whole."""

from __future__ import annotations

import random

from postlens.operators.near_copies import meeting_pairs, near_copy_groups
from postlens.plans import training
from tests.conftest import sf_dir


def groups_by_hand(texts: dict[int, str]) -> dict[int, int]:
    sets = {k: set(t.lower().split()) for k, t in texts.items()}
    group = {k: k for k in texts}
    for a in sorted(sets):
        for b in sets:
            if a < b and (sets[a] == sets[b]
                          or 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_groups_equal_all_pairs(spark):
    draw = random.Random(4)
    texts = {}
    for k in range(60):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice((1, 5, 9, 10, 11, 20, 45, 130)))]
        for _ in range(6):  # a chain: every text differs a little from the one before
            texts[len(texts)] = " ".join(words)
            for _ in range(draw.randrange(1 + len(words) // 12)):
                words[draw.randrange(len(words))] = f"w{draw.randrange(500)}"
            words.append(draw.choice(words))
            draw.shuffle(words)
    texts |= {1000: " ", 1001: "\t", 1002: "A b", 1003: "b a B"}
    order = list(texts.items())
    draw.shuffle(order)
    got = near_copy_groups(spark.createDataFrame(order, "doc_id long, clean_text string"))
    expected = groups_by_hand(texts)
    assert {r.doc_id: r.group_id for r in got.collect()} == expected
    assert 60 < len(set(expected.values())) < 300


def test_short_texts_that_meet_by_chance_are_not_compared(spark):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(60)]
    sets = [(k, sorted(draw.sample(words, 12))) for k in range(2000)]
    sets.append((2000, sorted([*sets[0][1], "other"])))  # the one near copy
    pairs = {(r.a, r.b) for r in meeting_pairs(
        spark.createDataFrame(sets, "first_id long, tokens array<string>")).collect()}
    assert (0, 2000) in pairs
    assert len(pairs) < 20


def test_no_group_is_cut(spark):
    folder = sf_dir("odd")
    rows = training.split_near_copies(spark, folder).collect()
    assert len(rows) == len({r.doc_id for r in rows}) == training.usable(spark, folder).count()
    sides = {(r.group_id, r.side) for r in rows}
    assert len(sides) == len({r.group_id for r in rows})
    assert 0.07 < sum(side == "test" for _, side in sides) / len(sides) < 0.13
