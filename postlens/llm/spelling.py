"""Group spelling variants: frequent words that one edit turns into each other.

Two words are one edit apart exactly when their common prefix and common suffix together
reach the longer word's length less one.  The edit lies in one half of the longer word,
so the other half is common to both: words meet in a group under either half.  A group's
words become rows of padded code-point matrices, one aligned left and one aligned right,
and whole matrices are compared row against row.  Groups beyond ``BLOCK`` words are cut
into blocks, and every pair of blocks (a tile) is a piece of work of its own, so a half
that very many words share is spread over tasks.

Defined results: null and empty texts hold no words; repeated rows count again; further
columns are ignored; an empty table gives an empty result.  Of equally frequent near
words the first in code-point order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.joins import broadcast_if_short
from postlens.sources.workspace import materialize

MIN_LENGTH = 6           # code points of a word worth comparing
MIN_COUNT = 5            # occurrences of a word worth comparing
DOMINANCE = 5            # a form is this many times as frequent as its variant
BLOCK = 1024             # words of a group compared in one tile
CHUNK_CELLS = 1 << 23    # code points compared at once
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[A-Za-zÀ-ÿ]+"

PAIRS = "a string, a_n long, b string, b_n long"


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of Latin letters in ``text``, A to Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
                       .alias("word"))
    lowered = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER))
    return runs.select("doc_id", lowered.otherwise(F.col("word")).alias("word"))


def frequent_words(words: DataFrame) -> DataFrame:
    """``word, n`` of the words long and frequent enough to compare."""
    return (words.filter(F.length("word") >= MIN_LENGTH)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_COUNT))


def _halves(word: Column, length: Column) -> Column:
    """Groups a word meets others in: by the half kept, for either length of the longer word."""
    def kept(extra: int) -> list[Column]:
        longer = length + extra
        half = F.floor(longer / 2).cast("int")
        return [F.struct(longer.alias("longer"), F.lit(True).alias("prefix"),
                         F.substring(word, F.lit(1), half).alias("half")),
                F.struct(longer.alias("longer"), F.lit(False).alias("prefix"),
                         F.substring(word, half + 1 - extra, longer - half).alias("half"))]
    return F.array(*kept(0), *kept(1))


def tiles(words: DataFrame) -> DataFrame:
    """Every word of ``word, n`` once per tile: ``longer, prefix, half, low, high, block``.

    A group of one block has one tile; block pair (low, high) of a larger one holds the
    words of both.
    """
    keys = ["longer", "prefix", "half"]
    placed = words.select("word", "n", F.inline(_halves(F.col("word"), F.length("word"))))
    large = materialize(placed.groupBy(*keys).agg(F.count("*").alias("size"))
                        .filter(F.col("size") > BLOCK)
                        .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
                        .drop("size"), "large-word-groups")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (placed.join(broadcast_if_short(large), keys, "left")
             .withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.withColumn("other", other).select(
        *keys, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "word", "n")


def code_points(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, and the words as rows padded with zeros behind and before them."""
    lengths = np.array([len(w) for w in words])
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = points.astype(np.min_scalar_type(int(points.max(initial=0))))
    at = np.arange(width)
    left = np.zeros((len(words), width), points.dtype)
    right = np.zeros((len(words), width), points.dtype)
    left[at < lengths[:, None]] = points
    right[at >= width - lengths[:, None]] = points
    return lengths, left, right


def near_rows(words: list[str], longer: int, prefix: np.ndarray, tile: np.ndarray,
              block: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs one edit apart, the longer word having ``longer`` code points.

    Rows of one ``tile`` are adjacent; ``split`` marks tiles of two different blocks.
    A pair whose halves both agree is reported under the prefix only.
    """
    lengths, left, right = code_points(words, longer)
    found_a, found_b = [], []
    rows = np.arange(len(words))
    for apart in range(1, len(words)):
        rows = rows[rows + apart < len(words)]
        rows = rows[tile[rows] == tile[rows + apart]]
        if not len(rows):
            break
        a = rows[(~split[rows] | (block[rows] != block[rows + apart]))
                 & (np.maximum(lengths[rows], lengths[rows + apart]) == longer)]
        b = a + apart
        before = (left[a] == left[b]).argmin(axis=1)
        after = (right[a] == right[b])[:, ::-1].argmin(axis=1)
        near = (before + after >= longer - 1) & (prefix[a] | (before < longer // 2))
        found_a.append(a[near])
        found_b.append(b[near])
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *found_a]), np.concatenate([empty, *found_b])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of sorted tiles, in chunks of whole tiles with one ``longer``."""
    held: list[pa.RecordBatch] = []

    def settle(table: pa.Table) -> pa.RecordBatch:
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        low, high = table["low"].to_numpy(), table["high"].to_numpy()
        a, b = near_rows(words, table["longer"][0].as_py(), table["prefix"].to_numpy(),
                         _tile_numbers(table), table["block"].to_numpy(), low != high)
        text = pa.array(words, pa.string())
        return pa.RecordBatch.from_arrays([text.take(pa.array(a)), pa.array(n[a]),
                                           text.take(pa.array(b)), pa.array(n[b])],
                                          ["a", "a_n", "b", "b_n"])

    def whole_chunks(last: bool) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        number, longer = _tile_numbers(table), table["longer"].to_numpy()
        end = len(table) if last else int(np.searchsorted(number, number[-1]))
        start = 0
        while start < end:
            stop = min(int(np.searchsorted(longer, longer[start], "right")), end)
            fits = start + max(1, CHUNK_CELLS // int(longer[start]))
            if fits < stop:  # the tile that reaches over the limit still belongs to the chunk
                stop = min(int(np.searchsorted(number, number[fits], "right")), stop)
            yield settle(table.slice(start, stop - start))
            start = stop
        held[:] = table.slice(end).to_batches()

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= 1 << 16:
            yield from whole_chunks(last=False)
    if held:
        yield from whole_chunks(last=True)


def _tile_numbers(table: pa.Table) -> np.ndarray:
    """Numbers from 0 that rise where the next tile starts."""
    new = np.zeros(len(table), bool)
    for name in ("longer", "prefix", "half", "low", "high"):
        column = table[name].combine_chunks().dictionary_encode()
        codes = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).indices
        codes = codes.to_numpy(zero_copy_only=False)
        new[1:] |= codes[1:] != codes[:-1]
    return np.cumsum(new)


def near_words(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: each two words of ``word, n`` one edit apart, once."""
    keys = ["longer", "prefix", "half", "low", "high"]
    return tiles(words).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare, PAIRS)


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where a chain of ``word, form`` steps from each word ends.

    Each round doubles the steps taken; a form is several times as frequent as its
    variant, so chains are short.
    """
    reached = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    reached = materialize(reached, "word-forms")
    while not reached.filter("moved").isEmpty():
        onward = reached.select(F.col("word").alias("at"), F.col("root").alias("next"))
        reached = materialize(
            reached.join(onward, F.col("root") == F.col("at"), "left")
            .select("word", F.coalesce("next", "root").alias("root"),
                    F.col("next").isNotNull().alias("moved")), "word-forms")
    return reached.select("word", "root")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the words of a table that holds one ``word`` per occurrence.

    Returns ``word, form, root, n, n_near, form_n``: ``form`` is the most frequent near
    word if at least ``DOMINANCE`` times as frequent, ``root`` the end of a chain of forms.
    """
    counted = materialize(frequent_words(words), "frequent-words")
    pairs = near_words(counted)
    sides = F.array(*[F.struct(F.col(x).alias("word"), F.col(y).alias("near"),
                               F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")])
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("near")))
    near = (pairs.select(F.inline(sides)).groupBy("word")
            .agg(F.count("*").alias("n_near"), best.alias("best")))
    dominated = -F.col("best.order") >= DOMINANCE * F.col("n")
    judged = materialize(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominated, F.col("best.near")).alias("form"),
        F.when(dominated, -F.col("best.order")).alias("form_n")), "near-words")
    roots = follow_forms(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
