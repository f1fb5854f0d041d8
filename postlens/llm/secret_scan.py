"""Find credentials in texts with one automaton for all rules.

The rules are compiled into one minimal deterministic automaton.  It reads every byte once
and finds all rules' spans: leftmost first, without overlap per rule, and long enough.

Defined results: a null or empty text has no spans.  Offsets count code points, the end
is exclusive.  Equal starts are listed in the order of the rules.  Repeated rows are
scanned alike, and a long line as fast as many short ones.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.automaton import Automaton, Rule, compile_rules

_SCAN_BYTES = 1 << 24

BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
         "[A-Za-z0-9+/_.=-]", 6, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
)
# The first line of a private key block.
MORE_RULES = (Rule("pem", r"-----BEGIN[A-Z\x20]*PRIVATE KEY-----"),)
RULES = BASE_RULES + MORE_RULES


def find_spans(automaton: Automaton, texts: list[str | None]) -> list[list[tuple[int, int, int]]]:
    """Per text, its spans as (start, rule number, end), in order."""
    coded = [(t or "").encode("utf-8", "replace") for t in texts]
    # No rule reads a line feed, so one between texts keeps matches apart.
    begins = np.cumsum([0] + [len(c) + 1 for c in coded])
    found = automaton.spans(b"\n".join(coded))
    rows = np.searchsorted(begins, [start for start, _, _ in found], "right") - 1
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for row, (start, k, end) in zip(rows.tolist(), found):
        spans[row].append((start - int(begins[row]), k, end - int(begins[row])))
    for row in set(rows.tolist()):
        if len(coded[row]) != len(texts[row]):
            spans[row] = _in_code_points(coded[row], spans[row])
    return spans


def _in_code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    chars, at, done = [], 0, 0
    for start, k, end in spans:
        done, at = done + len(text[at:start].decode()), start
        # Spans are ASCII, so their length is the same in characters.
        chars.append((done, k, done + end - start))
    return chars


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans``, an array of (kind, start, end)."""
    shared = docs.sparkSession.sparkContext.broadcast(compile_rules(rules))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
        block: list[str | None] = []
        held = 0
        for text in texts:
            block.append(text)
            held += len(text or "")
            if held > _SCAN_BYTES:
                yield block
                block, held = [], 0
        if block:
            yield block

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(rules[k].kind, start, end) for start, k, end in spans]
                     for block in blocks(batch.column(1).to_pylist())
                     for spans in find_spans(shared.value, block)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, `end`: long>>")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per base rule, a digest of their spans, all spans."""
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = [r.kind for r in BASE_RULES]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(kinds):
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    return found.select(
        "doc_id", *[F.size(of([k])).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listed(of(base)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
