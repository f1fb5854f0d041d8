"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds a bounded sample of its labelled text.  A
text is parsed greedily into the longest phrases that occur in the sample; text in the
sample's language needs few.  Phrases are normalised to bits per byte, count times
log2(sample length) over text length, the cross-parsing entropy, and the language with
the least wins.

The automata become flat transition tables over byte classes, in which a phrase's end
is a transition of its own, and whole batches of texts step through them together.
Texts are parsed in blocks of ``BLOCK`` bytes, every block in full; a phrase ends with
its block.

Defined results: a null text, or one without any letter, is ``und`` with score 0, as
is every text where no labelled row exists to learn from.  Equal entropies go to the
language with more labelled rows, then to the lesser name, with score 0.  Repeated rows
are judged alike.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 100        # labelled rows per language a model learns from
SAMPLE_CHARS = 400       # characters taken from each, at a place its id's hash chooses
BLOCK = 512
BATCH_BYTES = 1 << 23    # normalised text stepped through together
UNKNOWN = "und"

_LETTERS_ONLY = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))
_PHRASE_END = 1 << 30


@dataclass
class CrossParser:
    """Transition tables per language, tie order first; class 0 pads a block's end."""

    languages: list[str]
    classes: bytes                 # byte -> class
    n_classes: int
    tables: list[np.ndarray]       # state * n_classes + class -> next state * n_classes
    bits_per_phrase: list[float]


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def normalise(text: str) -> bytes:
    """Lower-case letters, with one space for whatever ASCII lies between words."""
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()
    return b" " + b" ".join(words) + b" "


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the least automaton that reads every substring of ``text``."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at >= 0:
            seen = steps[at][byte]
            if length[seen] == length[at] + 1:
                link[new] = seen
            else:
                copy = len(steps)
                steps.append(dict(steps[seen]))
                length.append(length[at] + 1)
                link.append(link[seen])
                while at >= 0 and steps[at].get(byte) == seen:
                    steps[at][byte] = copy
                    at = link[at]
                link[seen] = link[new] = copy
        last = new
    return steps


def build_parser(samples: dict[str, list[str]]) -> CrossParser:
    """A parser from sample texts per language, languages in tie order."""
    texts = {lang: b"".join(normalise(t) for t in parts) for lang, parts in samples.items()}
    used = sorted(set(b"".join(texts.values())))
    other = len(used) + 1                      # bytes that no sample holds
    classes = bytearray([other] * 256)
    for k, byte in enumerate(used):
        classes[byte] = k + 1
    width = other + 1
    tables = []
    for text in texts.values():
        steps = suffix_automaton(text)
        # Without a continuation the phrase ends and the byte starts the next one.
        table = np.full((len(steps), width), _PHRASE_END, np.int32)
        for byte, to in steps[0].items():
            table[:, classes[byte]] = to * width | _PHRASE_END
        for state, onward in enumerate(steps):
            for byte, to in onward.items():
                table[state, classes[byte]] = to * width
        table[:, 0] = 0
        tables.append(table.ravel())
    return CrossParser(list(texts), bytes(classes), width, tables,
                       [math.log2(len(t) + 1) for t in texts.values()])


def phrase_bits(parser: CrossParser, texts: list[bytes]) -> np.ndarray:
    """Cross-parsing entropy, bits per byte, of each text (row) in each language."""
    blocks = np.array([-(-len(t) // BLOCK) for t in texts])
    buffer = b"".join(t.translate(parser.classes).ljust(n * BLOCK, b"\0")
                      for t, n in zip(texts, blocks.tolist()))
    columns = np.ascontiguousarray(np.frombuffer(buffer, np.uint8).reshape(-1, BLOCK).T)
    starts = np.cumsum(blocks) - blocks
    sizes = np.array([len(t) for t in texts])
    bits = np.empty((len(texts), len(parser.tables)))
    for k, table in enumerate(parser.tables):
        state = np.zeros(columns.shape[1], np.int32)
        ends = np.zeros(columns.shape[1], np.int32)
        for column in columns:
            state += column
            state = table[state]
            ends += state >> 30
            state &= _PHRASE_END - 1
        bits[:, k] = np.add.reduceat(ends, starts) * parser.bits_per_phrase[k] / sizes
    return bits


def predict(parser: CrossParser, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and score of each text; the score is the winner's lead over the next."""
    langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    waiting: list[tuple[int, bytes]] = []

    def settle() -> None:
        bits = phrase_bits(parser, [t for _, t in waiting])
        best = bits.argmin(axis=1)
        ranked = np.sort(bits, axis=1)
        second = ranked[:, 1] if bits.shape[1] > 1 else np.maximum(ranked[:, 0], 1.0)
        lead = np.where(second > 0, 1 - ranked[:, 0] / np.where(second > 0, second, 1), 0.0)
        for (row, _), k, score in zip(waiting, best.tolist(), lead.tolist()):
            langs[row], scores[row] = parser.languages[k], min(1.0, max(0.0, score))
        waiting.clear()

    held = 0
    for row, text in enumerate(texts):
        if text and parser.languages and has_letter(text):
            waiting.append((row, normalise(text)))
            held += len(waiting[-1][1]) + BLOCK
            if held > BATCH_BYTES:
                settle()
                held = 0
    if waiting:
        settle()
    return langs, scores


def learn(labelled: DataFrame) -> CrossParser:
    """Fit on ``SAMPLE_ROWS`` excerpts per language of ``labelled`` (doc_id, text, lang)."""
    order = F.xxhash64(F.col("doc_id"), F.lit(7))
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    room = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    excerpt = F.substring("text", (F.pmod(order, room) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    least = Window.partitionBy("lang").orderBy("order", "excerpt")
    rows = (usable.select("lang", order.alias("order"), excerpt.alias("excerpt"))
            .withColumn("at", F.row_number().over(least)).filter(F.col("at") <= SAMPLE_ROWS)
            .orderBy("lang", "at").collect())
    counts = {r.lang: r["count"] for r in
              labelled.filter("lang is not null").groupBy("lang").count().collect()}
    samples: dict[str, list[str]] = {}
    for lang in sorted({r.lang for r in rows}, key=lambda x: (-counts[x], x)):
        samples[lang] = [r.excerpt for r in rows if r.lang == lang]
    return build_parser(samples)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth of them, by the id's checksum."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn_from_documents(docs: DataFrame) -> CrossParser:
    """Fit on the labelled documents that are not held out."""
    return learn(docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))


def predicted_languages(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred``, ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = predict(shared.value, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(label, "doc_id long, lang_pred string, score double")


def keep_languages(docs: DataFrame, languages: Sequence[str] | None = None) -> DataFrame:
    """``docs`` whose text is in one of ``languages`` (None: in any language that can be told).

    ``lang`` gets the predicted language where it was null.  Where no labelled row exists
    to learn from, every text with a letter stays if no languages are asked for.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_from_documents(docs))

    @F.arrow_udf("string")
    def predicted(texts: pa.Array) -> pa.Array:
        found = texts.to_pylist()
        if not shared.value.languages:  # an empty name: some language, but not which
            return pa.array(["" if t and has_letter(t) else UNKNOWN for t in found], pa.string())
        return pa.array(predict(shared.value, found)[0], pa.string())

    # Not deterministic, so that Spark parses each text once for the filter and the column.
    named = docs.withColumn("_predicted", predicted.asNondeterministic()(docs["text"]))
    told = F.col("_predicted")
    wanted = told != UNKNOWN if languages is None else told.isin(*languages)
    filled = F.coalesce("lang", F.nullif(told, F.lit("")))
    return named.filter(wanted).withColumn("lang", filled).select(*docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = predicted_languages(docs, learn_from_documents(docs))
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False))
                        .alias("held_out"), "lang_pred", "score")
