"""The trie against plain lookups, and scores against the model's formula worked out directly."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import lm_scoring
from postlens.llm.trie import EliasFano, PairTrie
from tests.conftest import sf_dir
from tests.llm.rows import ODD_ROWS, documents, words


@pytest.mark.parametrize("n,universe", [(0, 5), (1, 1), (1, 1000), (900, 1000), (500, 1 << 40)])
def test_coded_sequences_read_back(n, universe):
    draw = np.random.default_rng(n)
    values = np.sort(draw.integers(0, universe, n))
    coded = EliasFano(values, universe)
    assert (coded.get(np.arange(n)) == values).all()
    wanted = np.append(values, draw.integers(0, universe, 200))
    assert (coded.successor(wanted) == np.searchsorted(values, wanted)).all()


def test_trie_finds_its_pairs_only():
    draw = np.random.default_rng(1)
    pairs = np.unique(draw.integers(0, 60, (2, 900)).astype(np.uint64) << np.uint64(33), axis=1)
    values = draw.random(pairs.shape[1]) * 5
    trie = PairTrie(*pairs, values)
    assert np.abs(trie.code_values[trie.find(*pairs)] - values).max() < 0.02
    assert (trie.find(pairs[0], pairs[1] + np.uint64(1)) == 0).all()
    none = PairTrie(pairs[0][:0], pairs[1][:0], values[:0])
    assert (none.find(*pairs) == 0).all()


def by_hand(rows, learned_ids, prior):
    """(n_tokens, n_known, base, score) per row, in the order given."""
    texts = ["".join(c.lower() if c.isascii() else c for c in t or "").encode().split() + [None]
             for _, t in rows]
    learn = [t for (i, _), t in zip(rows, texts) if i in learned_ids]
    single = Counter(w for t in learn for w in t)
    double = Counter(p for t in learn for p in zip([None, *t], t))
    total, kinds = sum(single.values()), len(single)
    p = {w: (single[w] + 0.5) / (total + 0.5 * (kinds + 1)) for t in texts for w in t}
    return [(len(t), sum(single[w] > 0 for w in t), sum(math.log10(p[w]) for w in t),
             sum(math.log10((double[v, w] + prior * p[w]) / (single[v] + prior))
                 for v, w in zip([None, *t], t))) for t in texts]


def test_scores_follow_the_formula(spark, monkeypatch):
    rows = [(k, words(k, 60, 50).replace("w1", "W1")) for k in range(100, 160)]
    rows += [(k, "same words again") for k in range(200, 230)]
    rows += [r for r in ODD_ROWS if r[0] is not None]
    docs = documents(spark, rows).repartition(3)
    learned = {i for i, _ in rows if i % 3}
    expected = sorted((i, *r) for (i, _), r in zip(rows, by_hand(rows, learned, 20.0)))
    for shard_tokens, common in ((1 << 21, 4096), (500, 50)):  # one shard, and many
        monkeypatch.setattr(lm_scoring, "SHARD_TOKENS", shard_tokens)
        monkeypatch.setattr(lm_scoring, "COMMON", common)
        found = lm_scoring.score_texts(docs, F.col("doc_id") % 3 != 0, prior=20.0).collect()
        got = sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in found)
        assert [r[:3] for r in got] == [r[:3] for r in expected]
        assert [r[3] for r in got] == pytest.approx([r[3] for r in expected], rel=1e-9)
        assert all(abs(g[4] - e[4]) < 0.02 * g[1] for g, e in zip(got, expected))


def test_tables_without_rows_or_training_texts(spark):
    assert lm_scoring.score_texts(documents(spark, []), F.lit(True)).count() == 0
    got = lm_scoring.score_texts(documents(spark, ODD_ROWS), F.lit(None).cast("boolean")).collect()
    assert len(got) == len(ODD_ROWS) and {r.train_tokens for r in got} == {0}
    assert all(r.n_known == 0 and r.base_score == 0 and abs(r.score) < 1e-9 for r in got)


def test_held_out_texts_score_better_than_by_single_words(spark):
    got = lm_scoring.document_scores(spark, sf_dir("sf0.01")).filter("held_out").agg(
        F.sum("score") - F.sum("base_score"), F.sum("n_tokens")).first()
    assert got[0] > 0.1 * got[1]
