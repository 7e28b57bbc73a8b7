"""Spans of entities in documents: base patterns, and a random field that adds what they miss."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.crf import Tokens, telling_words
from tessera.llm.sparse import SparseRows, texts_of
from tessera.llm.textblocks import WordBlock, lists, word_blocks

SAMPLE_DOCUMENTS = 8000
SPAN = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("base", T.BooleanType()),
    ]
)

#: Kind and places in bytes.
Span = tuple[str, int, int]


def row_bytes(block, row: int) -> bytes:
    return block.data[block.offsets[row] : block.offsets[row + 1] - 1].tobytes()


def sampled_tokens(
    documents: DataFrame, key: str, text: str, rows: int, marks: np.ndarray | Callable[[WordBlock], np.ndarray], describe: Callable[[bytes], list[bytes]], find: Callable[[bytes], list[Span]], label: Callable[[Tokens, dict[int, list[Span]]], np.ndarray], vary: Callable[[bytes, list[Span]], tuple[bytes, list[Span]]]
) -> tuple[Tokens, np.ndarray]:
    """Telling words of at most ``rows`` documents, labelled by the base patterns.

    Patterns only know entities that bear their marks.  So that the field doesn't learn the
    marks alone, documents with entities are also taken as ``vary`` rewrites them:
    it gives a text in which entities stand without their marks, and their spans.
    Keys that many documents share are left out.
    """
    chosen = documents.select(F.col(key).alias("_key")).where("_key is not null").distinct().orderBy(F.xxhash64("_key")).limit(rows)
    sample = texts_of(documents, chosen, key, text).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(0)) if batch.num_rows else ():
                tokens = telling_words(block, marks, describe)
                texts = {row: row_bytes(block, row) for row in np.unique(tokens.rows)}
                spans = {row: find(text) for row, text in texts.items()}
                found = [(tokens, label(tokens, spans))]
                varied = [vary(texts[row], held) for row, held in spans.items() if held]
                for other in word_blocks(pa.array([t.decode(errors="replace") for t, _ in varied], pa.string())):
                    tokens = telling_words(other, marks, describe)
                    found.append((tokens, label(tokens, {row: held for row, (_, held) in enumerate(varied[other.first_row :])})))
                yield pa.RecordBatch.from_arrays([pa.array([cloudpickle.dumps(f) for f in found], pa.binary())], names=["tokens"])

    parts = [cloudpickle.loads(p) for p in sorted(bytes(r[0]) for r in sample.mapInArrow(run, "tokens binary").collect())]
    labels, n_rows, n_features = [np.empty(0, np.int64)], 0, 0
    columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(6)]
    texts: list[bytes] = []
    for tokens, known in parts:
        f = tokens.features
        for column, values in zip(columns, (tokens.rows + n_rows, tokens.words, tokens.starts, tokens.ends, f.bounds[1:] + n_features, f.features)):
            column.append(values)
        texts += tokens.texts
        labels.append(known)
        n_rows += int(tokens.rows.max(initial=0)) + 1
        n_features += len(f.features)
    place, words, starts, ends, bounds, features = (np.concatenate(c) for c in columns)
    rows_of = SparseRows(np.append(0, bounds), features, np.ones(len(features), np.float32))
    return Tokens(place, words, starts, ends, texts, rows_of), np.concatenate(labels)


def spans_of(
    text: pa.Array, marks: np.ndarray | Callable[[WordBlock], np.ndarray], describe: Callable[[bytes], list[bytes]], worth: Callable[..., np.ndarray], find: Callable[[bytes], list[Span]], add: Callable[[Tokens], Iterator[tuple[int, Span]]], kinds: tuple[str, ...]
) -> pa.Array:
    """The spans of each text, in code points, by start and then kind.

    ``find`` gives base spans of the rows that are ``worth`` a look, ``add`` the
    field's spans; those that touch a base span are left out.
    """
    values: list[tuple[str, int, int, bool]] = []
    counts = np.zeros(len(text), np.int64)
    for block in word_blocks(text):
        added: dict[int, list[Span]] = {}
        for row, span in add(telling_words(block, marks, describe)):
            added.setdefault(row, []).append(span)
        for row in np.union1d(np.flatnonzero(worth(block)), np.array([*added], np.int64)):
            data = row_bytes(block, row)
            base = find(data)
            spans = [(*s, True) for s in base]
            spans += [(*s, False) for s in added.get(row, ()) if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
            if spans:
                points = np.append(0, np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))
                values += [(k, int(points[s]), int(points[e]), b) for k, s, e, b in sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))]
                counts[block.first_row + row] = len(spans)
    columns = [pa.array([v[k] for v in values], t) for k, t in enumerate((pa.string(), pa.int32(), pa.int32(), pa.bool_()))]
    return lists(pa.StructArray.from_arrays(columns, names=SPAN.names), counts)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(found: DataFrame, key: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of base spans by kind, a digest of them, and all spans."""
    base = F.filter("spans", lambda s: s["base"])
    found_kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(base) - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select(key, *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
