"""Score texts with an n-gram language model trained on the corpus itself.

The model is a Dirichlet-smoothed bigram model: after a word ``v``, a word ``w`` has the
probability ``(c(v, w) + prior * p(w)) / (c(v) + prior)``, where ``p`` is the smoothed
unigram distribution.  Its logarithm is a sum of parts that need ``w``'s counts, ``v``'s
counts, or the pair's; so everything about a pair can be looked up where ``w`` is kept.

The model grows with the corpus and never has to fit one machine.  Tasks turn runs of
texts (slices) into their distinct word pairs and send these to shards by word.  A shard
adds up its pairs from training texts, builds a trie of them (:mod:`postlens.llm.trie`)
and answers each slice with a coded value per pair.  A pair travels once per slice
however many texts hold it, and words that make up much of the corpus are spread over
shards by the word before them.  The slices' texts, kept as lists of pair numbers, then
add up their values.

Words are runs of anything but ASCII white space, A to Z in lower case; each text ends
with an end token.  Words are told apart by 64-bit hashes, preceding words by 40 bits.

Defined results: null and empty texts hold the end token only; a row whose ``learn`` is
null or false is scored but not learned from; repeated rows count again; further columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.batches import by_text_size
from postlens.llm.trie import PairTrie
from postlens.sources.workspace import materialize

PRIOR = 300.0            # how many occurrences of a word its successors' prior is worth
TEXT_BYTES = 1 << 23     # text of a slice
SHARD_TOKENS = 1 << 21   # tokens whose pairs meet in one shard, on average
COMMON = 4096            # words above this fraction of all tokens are spread: at most so many
END = np.uint64(xxhash.xxh64_intdigest(b" "))  # no word holds a space; also precedes a text
CONTEXT_BYTES = 5

SLICES = ("shard long, slice long, part long, doc_ids array<long>, learn array<boolean>, "
          "sizes binary, refs binary, words binary, runs binary, previous binary, counts binary")
ANSWERS = ("slice long, part long, doc_ids array<long>, learn array<boolean>, sizes binary, "
           "refs binary, runs binary, word_counts binary, codes binary, code_values binary")
SCORES = ("doc_id long, learn boolean, n_tokens long, n_known long, base_score double, "
          "score double")


def pack(values: np.ndarray, width: int) -> bytes:
    """Whole numbers as ``width`` planes of bytes, which compress well where high ones are 0."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return np.ascontiguousarray(planes.T).tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :width] = planes.T
    return values.view("<u8").ravel()


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the distinct tokens, and per token its number among them and its row.

    The last id is the end token's; every row has one, after its words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat, row = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(flat), 0)
    words, row = flat.filter(filled).dictionary_encode(), row.filter(filled).to_numpy()
    ids = np.array([xxhash.xxh64_intdigest(w) for w in words.dictionary.cast(pa.binary()).to_pylist()]
                   + [END], np.uint64)
    rows = np.repeat(np.arange(len(texts)), np.bincount(row, minlength=len(texts)) + 1)
    numbers = np.full(len(rows), len(ids) - 1, np.int64)
    numbers[np.arange(len(row)) + row] = words.indices.to_numpy()
    return ids, numbers, rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in by_text_size(batch, "text", TEXT_BYTES):
            ids, numbers, rows = tokens(part.column("text"))
            learn = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids.view(np.int64)), pa.array(np.bincount(numbers, minlength=len(ids))),
                 pa.array(np.bincount(numbers[learn[rows]], minlength=len(ids)))],
                ["word", "n", "learned"])


class Counts:
    """Corpus-wide numbers that every task needs; ``common`` words are at most ``COMMON``."""

    def __init__(self, words: DataFrame, prior: float):
        """From ``word, n, learned``, a written table."""
        self.prior = prior
        one = words.agg(F.sum("n"), F.sum("learned"), F.count_if(F.col("learned") > 0)).first()
        self.tokens, self.learned, self.vocabulary = (x or 0 for x in one)
        common = words.filter(F.col("n") > self.tokens / COMMON).orderBy("word").collect()
        order = sorted((r.word % 2**64, r.learned) for r in common)
        self.common = np.array([w for w, _ in order], np.uint64)
        self.common_learned = np.array([n for _, n in order], np.int64)
        self.shards = max(1, -(-self.tokens // SHARD_TOKENS))

    def unigram(self, learned: np.ndarray) -> np.ndarray:
        """Probability of words that occur so often in the training texts."""
        return (learned + 0.5) / (self.learned + 0.5 * (self.vocabulary + 1))


def _slices(counts: Counts):
    """Per slice a row with its texts as pair numbers, and a row of distinct pairs per shard."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in by_text_size(batch, "text", TEXT_BYTES):
                yield pa.RecordBatch.from_pylist(_slice_rows(counts, part, number),
                                                 pa.schema(_SLICE_FIELDS))
                number += 1
    return cut


_SLICE_FIELDS = [("shard", pa.int64()), ("slice", pa.int64()), ("part", pa.int64()),
                 ("doc_ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                 *[(c, pa.binary()) for c in ("sizes", "refs", "words", "runs", "previous", "counts")]]
_ANSWER_FIELDS = [*_SLICE_FIELDS[1:7], *[(c, pa.binary()) for c in
                                         ("runs", "word_counts", "codes", "code_values")]]


def _slice_rows(counts: Counts, part: pa.RecordBatch, number: int) -> list[dict]:
    ids, word, row = tokens(part.column("text"))
    previous = np.append(len(ids) - 1, word[:-1])
    pairs, ref = np.unique(word * len(ids) + previous, return_inverse=True)
    learn = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)
    learned = np.bincount(ref[learn[row]], minlength=len(pairs))
    word_id, previous_id = ids[pairs // len(ids)], ids[pairs % len(ids)]
    spread = np.where(np.isin(word_id, counts.common), previous_id >> np.uint64(24), np.uint64(0))
    shard = ((word_id ^ spread) % np.uint64(counts.shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    # A text's pairs may come in any order, as they are only added up.
    refs = place[ref][np.lexsort((place[ref], row))]
    rows = [{"shard": number % counts.shards, "slice": number, "part": -1,
             "doc_ids": part.column("doc_id").to_pylist(), "learn": learn.tolist(),
             "sizes": pack(np.bincount(row), 4), "refs": pack(refs, 4)}]
    ends = np.flatnonzero(np.diff(shard[order])) + 1
    for at in np.split(order, ends):
        first = np.append(True, word_id[at][1:] != word_id[at][:-1])
        rows.append({"shard": int(shard[at[0]]), "slice": number, "part": int(shard[at[0]]),
                     "words": pack(word_id[at][first], 8),
                     "runs": pack(np.diff(np.append(np.flatnonzero(first), len(at))), 4),
                     "previous": pack(previous_id[at], CONTEXT_BYTES), "counts": pack(learned[at], 4)})
    return rows


def rows_by(key: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Adjacent rows with one value of ``key``, as dictionaries."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=itemgetter(key)):
        yield list(group)


def _answers(counts: Counts):
    """Build each shard's trie and answer its slices; rows with texts pass through."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_by("shard", batches):
            texts = [r for r in rows if r["part"] < 0]
            asked = [r for r in rows if r["part"] >= 0]
            for r in texts + (_answer_shard(counts, asked) if asked else []):
                yield pa.RecordBatch.from_pylist([r], pa.schema(_ANSWER_FIELDS))
    return answer


def _answer_shard(counts: Counts, rows: list[dict]) -> list[dict]:
    words = [unpack(r["words"], 8) for r in rows]
    runs = [unpack(r["runs"], 4).astype(np.int64) for r in rows]
    word = np.concatenate([np.repeat(w, n) for w, n in zip(words, runs)])
    previous = np.concatenate([unpack(r["previous"], CONTEXT_BYTES) for r in rows])
    learned = np.concatenate([unpack(r["counts"], 4) for r in rows]).astype(np.int64)

    seen = np.flatnonzero(learned)
    seen = seen[np.lexsort((previous[seen], word[seen]))]
    known, learned = word[seen], learned[seen]
    new_word = np.append(True, known[1:] != known[:-1])[:len(seen)]
    new_pair = new_word | np.append(True, previous[seen][1:] != previous[seen][:-1])[:len(seen)]
    starts = np.flatnonzero(new_word)
    vocabulary, totals = known[new_word], _sums(learned, starts)
    if len(counts.common):  # other shards hold further pairs of these words
        place = np.minimum(np.searchsorted(counts.common, vocabulary), len(counts.common) - 1)
        totals = np.where(counts.common[place] == vocabulary, counts.common_learned[place], totals)
    pair_counts = _sums(learned, np.flatnonzero(new_pair))
    unigram = counts.unigram(totals[np.cumsum(new_word)[new_pair] - 1])
    trie = PairTrie(known[new_pair], previous[seen][new_pair],
                    np.log10(1 + pair_counts / (counts.prior * unigram)))

    codes = np.split(trie.find(word, previous), np.cumsum([n.sum() for n in runs])[:-1])
    return [{"slice": r["slice"], "part": r["part"], "runs": r["runs"], "codes": found.tobytes(),
             "word_counts": pack(_counts_of(counts, w, vocabulary, totals), 6),
             "code_values": trie.code_values.tobytes()} for r, w, found in zip(rows, words, codes)]


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _counts_of(counts: Counts, words: np.ndarray, vocabulary: np.ndarray,
               totals: np.ndarray) -> np.ndarray:
    """Occurrences of ``words`` in the training texts."""
    found = np.zeros(len(words), np.int64)
    for listed, n in ((vocabulary, totals), (counts.common, counts.common_learned)):
        if len(listed):
            place = np.minimum(np.searchsorted(listed, words), len(listed) - 1)
            found = np.where(listed[place] == words, n[place], found)
    return found


def _add_up(counts: Counts):
    """Sum each text's values from the answers to its slice."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_by("slice", batches):
            texts, *answers = sorted(rows, key=itemgetter("part"))
            seen = np.concatenate([np.repeat(unpack(r["word_counts"], 6), unpack(r["runs"], 4)
                                             .astype(np.int64)) for r in answers]).astype(np.int64)
            gain = np.concatenate([np.frombuffer(r["code_values"])[np.frombuffer(r["codes"], np.uint8)]
                                   for r in answers])
            refs = unpack(texts["refs"], 4).astype(np.int64)
            sizes = unpack(texts["sizes"], 4).astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            base = np.log10(counts.unigram(seen))
            # Every token is also the one before another, the end token before the first.
            model = base + gain + np.log10(counts.prior / (seen + counts.prior))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts["doc_ids"], pa.int64()), pa.array(texts["learn"], pa.bool_()),
                 pa.array(sizes), *[pa.array(np.add.reduceat(values[refs], starts))
                                    for values in ((seen > 0).astype(np.int64), base, model)]],
                ["doc_id", "learn", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_texts(docs: DataFrame, learn: Column, prior: float = PRIOR) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) where ``learn`` holds; score all.

    Returns ``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score``: the
    text's log10 probability by the unigram distribution and by the model.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    words = texts.mapInArrow(_count_words, "word long, n long, learned long")
    counts = Counts(materialize(words.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("learned").alias("learned")), "word-counts"), prior)
    pairs = texts.mapInArrow(_slices(counts), SLICES) \
        .repartition(counts.shards, "shard").sortWithinPartitions("shard")
    answers = pairs.mapInArrow(_answers(counts), ANSWERS) \
        .repartition("slice").sortWithinPartitions("slice")
    return answers.mapInArrow(_add_up(counts), SCORES).select(
        "doc_id", "learn", "n_tokens", "n_known",
        F.lit(counts.learned).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by the id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model of those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, ~held_out(F.col("doc_id"))).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
