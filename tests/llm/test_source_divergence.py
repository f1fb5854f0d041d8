"""Divergences against a plain Python count of the same documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from postlens.llm import source_divergence
from tests.llm.rows import ODD_ROWS, documents, words


def by_hand(rows):
    """The whole result for rows of (doc_id, text, lang, source)."""
    uses, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang, source].update(terms)
        holders[lang].update(set(terms))
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = {t for t, n in holders[lang].items() if n >= source_divergence.MIN_DOCUMENTS}
        whole = sum((uses[lang, s] for s in names), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(uses[lang, s]) for s in names}
        q = shares(whole)

        def ranked(source, part, values, last=None):
            order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:last]
            found.update((lang, source, part, item, value, k + 1)
                         for k, (item, value) in enumerate(order))

        for s in names:
            ranked(s, "pair", {o: sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept)
                               for o in names - {s}})
            ranked(s, "term", {t: (p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]) for t in kept
                               if uses[lang, s][t] and p[s][t] > q[t]}, source_divergence.TOP_TERMS)
    return found


def letters(seed):
    """Invented words of letters only, some in capitals or with an accent."""
    spelt = words(seed, 30, 40).translate(str.maketrans("0123456789", "abcdefghij"))
    return spelt.replace("wa", "WÁ-x") + "."


def test_divergences_equal_a_plain_count(spark, monkeypatch):
    rows = [(k, letters(k), ("en", "de", None)[k % 3], ("web", "book", "é", None)[k % 4])
            for k in range(240)]
    rows += [(*r, "xx", f"s{k % 3}") for k, r in enumerate(ODD_ROWS)]
    rows += [(900, None, "en", "silent"), (901, "ß ß", "alone", "one")]
    for cells, size in ((source_divergence.SHARD_CELLS, 1 << 24), (16, 100)):
        monkeypatch.setattr(source_divergence, "SHARD_CELLS", cells)
        monkeypatch.setattr(source_divergence, "TEXT_BYTES", size)
        got = source_divergence.divergences(documents(spark, rows)).collect()
        assert len(got) == len({tuple(r) for r in got})
        assert {tuple(r) for r in got} == by_hand(rows)


def test_shares_stay_exact_beyond_64_bits():
    import numpy as np
    count, total = 4 * 10**15, 4 * 10**15 + 12345
    got = source_divergence._shares(np.array([count]), np.array([total]))
    assert got[0] == 1 + 10**9 * (count + 2) // total


def test_an_empty_table_has_no_divergences(spark):
    assert source_divergence.divergences(documents(spark, [])).count() == 0
