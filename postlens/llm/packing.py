"""Pack tokenized examples into sequences by vector bin packing.

An example takes room in three ways at once: tokens, one segment, and the tokens that
bear loss (all of them, or those after a prompt).  A sequence is filled by the
dot-product heuristic: of the waiting pieces that fit, it takes the one whose demand
points most nearly where room is left.  When none fits but tokens are left, a waiting
piece is cut to fill them.  Every task packs its own rows from a pool of waiting
pieces, bounded in number and bytes, so nothing is shuffled; it leaves at most one sequence
part-filled.

Defined results: a null text is an empty one, with only the end token.  Rows that
repeat a ``doc_id`` are packed as examples of their own.  A null ``doc_id`` stays null.
An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 1
POOL = 4096               # pieces waiting in a task
POOL_BYTES = 64 << 20     # their ids
_CACHED_BYTES = 50 << 20  # known words in a worker

PIECES_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """Room of one sequence."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class WordTokenizer:
    """Token ids of a text as little-endian 32-bit bytes, word by word with a cache.

    The vocabulary file's tokenizer drops white space and never joins across it, so a
    text's ids are those of its words in turn.
    """

    # Of a word in these letters, normalisation changes the case alone.
    _last_plain = "\xff"
    _parts = regex.compile(r"\p{L}+|\p{N}|[^\p{L}\p{N}]+")

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        # Strings with ids of their own, such as <|endoftext|>; none is all letters.
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # The characters that stand for bytes in byte-level vocabularies.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self._symbols = {b: chr(b) for b in printable} | {
            b: chr(256 + k) for k, b in enumerate(others)}
        self._known: dict[str, bytes] = {}
        self._held = 0

    def _keep(self, word: str, ids: bytes) -> None:
        self._known[word] = ids
        self._held += 180 + len(word) + len(ids)  # with the two objects and their entry

    def _part(self, part: str) -> bytes:
        """Ids of lower-case letters, one digit, or a run of other characters."""
        ids = self._known.get(part)
        if ids is None:
            # Bytes as the characters of the same number, then as their symbols.
            symbols = part if part.isascii() else part.encode().decode("latin-1").translate(
                self._symbols)
            ids = array("I", [t.id for t in self._tokenizer.model.tokenize(symbols)]).tobytes()
            self._keep(part, ids)
        return ids

    def _word(self, word: str) -> bytes:
        lower = word.lower()
        plain = lower.isascii() or max(lower) <= self._last_plain
        if plain and lower.isprintable() and "'" not in lower:
            if lower.isalpha():
                return self._part(lower)
            if not any(s in word for s in self._special):
                return b"".join([self._part(p) for p in self._parts.findall(lower)])
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        # The tokenizer keeps four control characters that Python takes for white space.
        plain = not any(c in text for c in "\x1c\x1d\x1e\x1f")
        words = text.split() if plain else regex.findall(r"[\S\x1c-\x1f]+", text)
        known = self._known
        if self._held > _CACHED_BYTES:
            known.clear()
            self._held = 0
        for word in set(words).difference(known):
            ids = self._word(word)
            if word not in known:  # a word of lower-case letters is its own part
                self._keep(word, ids)
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def _tokenizer_of_worker(path: str) -> WordTokenizer:
    """One tokenizer, with the words it knows, for all tasks of a Python worker."""
    return WordTokenizer(path)


@dataclass
class _Piece:
    """A run of one example's ids that waits for a place."""

    doc_id: int | None
    ids: bytes               # end with the run's; those of placed parts may come before
    start: int
    length: int
    no_loss: int             # of the example, ids before the loss-bearing ones
    doc_tokens: int

    def first_ids(self, length: int) -> bytes:
        at = len(self.ids) - 4 * self.length
        return self.ids[at:at + 4 * length]

    def advance(self, length: int) -> None:
        self.start, self.length = self.start + length, self.length - length
        if 8 * self.length < len(self.ids):  # halving each time keeps the copies cheap
            self.ids = self.first_ids(self.length)

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.no_loss))

    def fitting(self, tokens: int, loss: int) -> int:
        """The most ids from the piece's start that fit into this room."""
        free = max(0, self.no_loss - self.start)
        return min(self.length, tokens, free + loss)


class _Packer:
    """Fills one sequence after another from a pool of waiting pieces."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits = limits
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.sequence = first_sequence
        self.pieces: list[_Piece] = []
        self.demand = np.zeros((3, 2 * POOL))  # a column per piece
        self.held = 0            # bytes of the waiting pieces' ids
        self.waiting = 0         # their tokens

    def add(self, piece: _Piece) -> None:
        self.demand[:, len(self.pieces)] = piece.length, 1, piece.loss(piece.length)
        self.pieces.append(piece)
        self.held += len(piece.ids)
        self.waiting += piece.length

    def full(self) -> bool:
        """Whether the pool must shrink; what cannot fill a sequence may always wait."""
        return len(self.pieces) >= POOL or (
            self.held >= POOL_BYTES and self.waiting >= self.limits.tokens)

    def _take(self, k: int, length: int) -> _Piece:
        """Take ``length`` ids from piece ``k``; what is left of it stays in its place."""
        piece = self.pieces[k]
        taken = _Piece(piece.doc_id, piece.first_ids(length), piece.start, length, piece.no_loss,
                       piece.doc_tokens)
        self.held -= len(piece.ids)
        self.waiting -= length
        if length < piece.length:
            piece.advance(length)
            self.held += len(piece.ids)
            self.demand[:, k] = piece.length, 1, piece.loss(piece.length)
        else:
            last = self.pieces.pop()
            if k < len(self.pieces):
                self.pieces[k] = last
                self.demand[:, k] = self.demand[:, len(self.pieces)]
        return taken

    def fill(self) -> Iterator[tuple]:
        """Rows of the next sequence."""
        left, offset = self.room.copy(), 0
        while self.pieces and left[0] >= 1 and left[1] >= 1:
            demand = self.demand[:, :len(self.pieces)]
            fits = (demand <= left[:, None]).all(axis=0)
            towards = (left / self.room ** 2) @ demand
            if fits.any():
                k = int(np.where(fits, towards, -1.0).argmax())
                length = self.pieces[k].length
            else:
                k = int(towards.argmax())
                length = self.pieces[k].fitting(int(left[0]), int(left[2]))
                if length < 1:
                    break
            piece = self._take(k, length)
            yield (piece.doc_id, piece.start, length, zlib.crc32(piece.ids), piece.doc_tokens,
                   self.sequence, offset)
            left -= length, 1, piece.loss(length)
            offset += length
        self.sequence += 1


def pack(examples: DataFrame, tokenizer_path: str, limits: Limits = Limits(),
         prompt: str | None = None) -> DataFrame:
    """Pack ``examples`` (``doc_id``, ``text``) into sequences; one row per placed piece.

    ``prompt`` names a column whose text precedes ``text`` and bears no loss.  Returns
    ``doc_id``, ``start`` (ids of the example before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    end = np.array([END_ID], "<u4").tobytes()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in zip(*rows)], names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer_of_worker(tokenizer_path)
        packer = _Packer(limits, TaskContext.get().partitionId() << 33)
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text, before in zip(*(batch.column(k) for k in range(3))):
                ahead = tokenizer.ids(before.as_py() or "")
                ids = ahead + tokenizer.ids(text.as_py() or "") + end
                packer.add(_Piece(doc_id.as_py(), ids, 0, len(ids) // 4, len(ahead) // 4,
                                  len(ids) // 4))
                while packer.full():
                    rows.extend(packer.fill())
                if len(rows) >= 10_000:
                    yield batch_of(rows)
                    rows = []
        while packer.pieces:
            rows.extend(packer.fill())
        if rows:
            yield batch_of(rows)

    before = F.col(prompt) if prompt else F.lit(None)
    columns = examples.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                              before.cast("string").alias("before"))
    return columns.mapInArrow(place, PIECES_SCHEMA)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table packed into sequences of at most 2,048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
