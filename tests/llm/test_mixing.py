"""Source targets and the documents taken for them."""

from __future__ import annotations

from collections import Counter

import pytest

from postlens.llm import mixing
from tests.llm.rows import ODD_ROWS, documents, words


def targets_by_hand(sizes):
    """Share by weight, cap, and share the rest anew until nothing is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[k % 3] for k, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
            free.discard(s)
    return target


@pytest.fixture(scope="module")
def rows():
    made = [(100 + k, words(k, 5 + k % 60), "en", f"s{k % 7}" if k % 11 else None)
            for k in range(600)]
    return made + [(900, None, None, "empty"), (901, words(1, 5000), "en", "é")]


def test_targets_and_taken_words(spark, rows):
    got = mixing.mixture(documents(spark, rows)).collect()
    source = {r[0]: r[3] for r in rows}
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    sizes = Counter()
    for doc_id, n in size.items():
        sizes[source[doc_id]] += n
    expected, taken = targets_by_hand(sizes), Counter()
    for r in got:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(expected[source[r.doc_id]])
        assert r.taken <= 2 * r.size and r.taken == r.size * r.copies
        taken[source[r.doc_id]] += r.taken
    assert len(got) == len(rows)
    for name, target in expected.items():
        if name != "é":                        # one document, taken whole or not at all
            assert taken[name] == pytest.approx(target, rel=0.05)


def test_reruns_agree_and_rows_repeat_as_counted(spark, rows):
    docs = documents(spark, rows)
    first = {r.doc_id: r.copies for r in mixing.mixture(docs).collect()}
    assert first == {r.doc_id: r.copies for r in mixing.mixture(docs.repartition(5)).collect()}
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(
        {i: n for i, n in first.items() if n})


def test_odd_rows_and_empty_table(spark):
    assert mixing.mixture(documents(spark, ODD_ROWS)).count() == len(ODD_ROWS)
    assert mixing.mixture(documents(spark, [])).count() == 0
    assert mixing.repeat_documents(documents(spark, [])).count() == 0
