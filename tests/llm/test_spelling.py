"""Near words against a direct edit test of every two words."""

from __future__ import annotations

import random
from collections import Counter

from postlens.llm import spelling
from tests.llm.rows import ODD_ROWS, documents


def one_edit(a, b):
    """Whether inserting, deleting or replacing one code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)) if len(b) == len(a) + 1)


def by_hand(occurrences):
    count = {w: n for w, n in Counter(occurrences).items()
             if len(w) >= spelling.MIN_LENGTH and n >= spelling.MIN_COUNT}
    near = {w: [v for v in count if v != w and one_edit(w, v)] for w in count}
    form = {}
    for w in count:
        best = min(near[w], key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= spelling.DOMINANCE * count[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}


def test_variants_equal_a_direct_comparison(spark, monkeypatch):
    draw = random.Random(3)
    stems = ["".join(draw.choice("abé字") for _ in range(draw.randint(5, 9))) for _ in range(60)]
    stems += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "longer" * 300, "longer" * 300 + "x"]
    occurrences = []
    for k in range(400):
        word = draw.choice(stems)
        for _ in range(draw.randint(0, 2)):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "b" + word[at]]) + word[at + 1:]
        occurrences += [word] * draw.choice([1, 5, 6, 30, 200])
    words = spark.createDataFrame([(w,) for w in occurrences], "word string")
    for block in (spelling.BLOCK, 4):
        monkeypatch.setattr(spelling, "BLOCK", block)
        got = spelling.spelling_variants(words).collect()
        assert len(got) == len({r.word for r in got})
        assert {tuple(r) for r in got} == by_hand(occurrences)


def test_small_chunks_find_the_same_pairs(spark, monkeypatch):
    draw = random.Random(4)
    words = sorted({"".join(draw.choice("ab") for _ in range(draw.randint(6, 9))) for _ in range(300)})
    counted = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    tiles = spelling.tiles(counted).orderBy("longer", "prefix", "half", "low", "high").toArrow()
    for cells in (spelling.CHUNK_CELLS, 50):
        monkeypatch.setattr(spelling, "CHUNK_CELLS", cells)
        pairs = [frozenset((r["a"], r["b"])) for batch in spelling._compare(iter(tiles.to_batches()))
                 for r in batch.to_pylist()]
        assert len(pairs) == len(set(pairs))
        assert set(pairs) == {frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b)}


def test_chains_of_forms_end_at_their_root(spark):
    counts = [("colours", 5), ("colour", 30), ("color", 3), ("colourz", 200), ("kolourz", 2000)]
    words = spark.createDataFrame([(w,) for w, n in counts for _ in range(n)], "word string")
    got = {r.word: (r.form, r.root) for r in spelling.spelling_variants(words).collect()}
    assert got == {"colours": ("colourz", "kolourz"), "colour": ("colourz", "kolourz"),
                   "colourz": ("kolourz", "kolourz"), "kolourz": (None, "kolourz")}


def test_words_of_odd_texts(spark):
    rows = ODD_ROWS + [(20, "ÀÉ-Straße X2y naïve")]
    got = spelling.text_words(documents(spark, rows)).filter("doc_id = 20 or doc_id in (1, 2, 3)")
    assert [r.word for r in got.collect()] == ["ÀÉ", "straße", "x", "y", "naïve"]
    assert spelling.spelling_variants(spelling.text_words(documents(spark, []))).count() == 0
