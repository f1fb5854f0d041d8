"""Packed pieces against the tokenizer's own ids."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from postlens.llm import packing
from tests.llm.rows import ODD_ROWS, documents, words


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.default_tokenizer())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_ids_equal_the_tokenizers(tokenizer):
    fast = packing.WordTokenizer(packing.default_tokenizer())
    for text in ["Don't STOP, it's 42% of naïve café's!", "ΟΔΟΣ İstanbul ŞŞ été",
                 "日本語 テスト　ok", "a b c\x85d\x1cd\x1fe", "<|endoftext|> x</w>", "a<|endoftext|>b <|StartOfText|>",
                 "é<|startoftext|><|endoftext|>'s", "ÿ÷×ß-_-¿", "",
                 "tab\tnew\nline  \x00 zero​width 🙂🙂 ﬁ"]:
        assert np.frombuffer(fast.ids(text), "<u4").tolist() == ids_of(tokenizer, text), text


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40)])
def test_every_id_is_placed_once_within_all_limits(spark, tokenizer, limits):
    rows = [*ODD_ROWS, *((100 + k, words(k, 3 * k + 1)) for k in range(60))]
    rows = [r for r in rows if r[0] not in (None, 5)]
    got = packing.pack(documents(spark, rows).coalesce(1), packing.default_tokenizer(), limits)
    texts = {doc_id: np.array([*ids_of(tokenizer, text), packing.END_ID], "<u4")
             for doc_id, text, *_ in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got.collect():
        ids = texts[r.doc_id]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for runs in pieces.values():
        assert sum(n for _, n, _ in runs) == runs[0][2]
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(sorted(runs), sorted(runs)[1:]))
    for runs in sequences.values():
        runs.sort()
        assert runs[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(runs, runs[1:]))
        assert sum(n for _, n in runs) <= min(limits.tokens, limits.loss_tokens)
        assert len(runs) <= limits.segments
    used = sum(n for runs in sequences.values() for _, n in runs)
    if limits == packing.Limits():
        assert used > 0.95 * limits.tokens * (len(sequences) - 1)


def test_prompts_bear_no_loss(spark):
    limits = packing.Limits(tokens=100, segments=10, loss_tokens=20)
    rows = [(k, words(k, 10), None, words(50 + k, 25)) for k in range(30)]
    got = packing.pack(documents(spark, rows).coalesce(1), packing.default_tokenizer(), limits,
                       prompt="source").collect()
    fast = packing.WordTokenizer(packing.default_tokenizer())
    ahead = {r[0]: len(fast.ids(r[3])) // 4 for r in rows}
    loss = defaultdict(int)
    for r in got:
        loss[r.sequence_id] += max(0, r.start + r.length - max(r.start, ahead[r.doc_id]))
    assert max(loss.values()) <= 20 and sum(r.length for r in got) == sum(
        {r.doc_id: r.doc_tokens for r in got}.values())


def test_long_examples_wait_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(packing, "POOL_BYTES", 1 << 20)
    packer = packing._Packer(packing.Limits(), 0)
    ids = np.arange(100_000, dtype="<u4").tobytes()
    rows = []
    for k in range(50):
        packer.add(packing._Piece(k, ids, 0, 100_000, 0, 100_000))
        while packer.full():
            rows.extend(packer.fill())
        assert packer.held == sum(len(p.ids) for p in packer.pieces) < 1 << 20
    while packer.pieces:
        rows.extend(packer.fill())
    assert packer.held == packer.waiting == 0
    assert sum(length for _, _, length, *_ in rows) == 50 * 100_000
    assert all(crc == zlib.crc32(ids[4 * start:4 * (start + length)])
               for _, start, length, crc, *_ in rows)
    assert rows[-1][5] + 1 == -(-50 * 100_000 // 2048)


def test_empty_table(spark):
    assert packing.pack(documents(spark, []), packing.default_tokenizer()).count() == 0


def test_known_words_are_counted_once():
    tokenizer = packing.WordTokenizer(packing.default_tokenizer())
    tokenizer.ids("good day Good day2")
    assert tokenizer._held == sum(180 + len(w) + len(ids) for w, ids in tokenizer._known.items())
