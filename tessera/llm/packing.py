"""Best-fit packing of documents into training sequences by minimum bin slack.

Documents are turned into tokens once; the plan needs only each piece's length.
A sequence is filled around the longest piece left: dynamic programming over a
bitset of reachable sums finds the combination of remaining lengths that leaves
the least slack.  Only the number of pieces of each length matters for that, so
the packing is planned on a histogram that is never longer than a sequence, and
a combination is used as often as the histogram allows.  Pieces are then ranked
within their length in parallel, take their places in the plan and are joined to
their tokens.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.textblocks import lists, shared, with_columns
from tessera.session import shared_checkpoint_dir
from tessera.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space that are too long for :data:`SPLIT`, whose look-ahead keeps a state for each character.
LONG_SPACE = 100_000
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACES = re.compile(f"(?<!{SPACE}){SPACE}{{{LONG_SPACE},}}")

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
    ]
)
BLOCK_ROWS = 1000


def encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Turns a text into token ids; the names of special tokens are ordinary text in it."""

    @cache
    def splitting(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    words = splitting(SPLIT)

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        for run in LONG_SPACES.finditer(text) if len(text) >= LONG_SPACE else ():
            end = run.end() - (run.end() < len(text))  # the last space goes with the word after it
            ids += words.encode_ordinary(text[start : run.start()]) + splitting(r"\s+").encode_ordinary(text[run.start() : end])
            start = end
        return ids + words.encode_ordinary(text[start:])

    return encode


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a vocabulary file with one base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut(n_tokens: int, sequence_tokens: int) -> Iterator[tuple[int, int]]:
    """``start, length`` of a document's pieces: full ones, after a first that may be shorter."""
    start, end = 0, (n_tokens - 1) % sequence_tokens + 1
    while start < n_tokens:
        yield start, end - start
        start, end = end, end + sequence_tokens


def tokenise(documents: DataFrame, vocabulary: str, sequence_tokens: int) -> DataFrame:
    """Pieces of every document of ``doc_id, text``: their places in it, lengths and token ids."""
    load = shared(documents.sparkSession, read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(load())
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                block, rows, held = batch.slice(first, BLOCK_ROWS), [], []
                for doc_id, text in zip(block.column(0).to_pylist(), block.column(1)):
                    held.append(np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], np.int32))
                    rows += [(doc_id, piece, *place) for piece, place in enumerate(cut(len(held[-1]), sequence_tokens))]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
                ids = lists(pa.array(np.concatenate(held)), columns[3].to_numpy())
                yield pa.RecordBatch.from_arrays([*columns, ids], names=PIECES.names)

    return documents.mapInArrow(run, PIECES)


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The combination of at most ``counts[length]`` pieces of each length that fills ``room`` best.

    Bit s of ``reached`` says that some combination sums to s.  Long lengths
    come first and the search ends when the room is full, which leaves the short
    ones, that fit anywhere, for later sequences.
    """
    reached, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        left, take = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            take = min(take, left)
            steps.append((reached, length, take))
            reached |= reached << length * take & mask
            left -= take
            take *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return sorted(chosen.items(), reverse=True)


def plan_sequences(histogram: dict[int, int], sequence_tokens: int) -> np.ndarray:
    """Places for every piece: rows of ``length, first rank, pieces in a sequence, first sequence, offset``.

    Pieces of ``length`` from ``first rank`` on go, so many in a sequence, to
    the sequences from ``first sequence`` on, side by side from ``offset``.
    """
    left, used, places, sequence = dict(histogram), {}, [], 0
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        chosen = dict(fullest({k: n for k, n in rest.items() if n}, sequence_tokens - longest))
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            places.append((length, used.get(length, 0), n, sequence, offset))
            used[length] = used.get(length, 0) + n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, from 0 within each length; a length's pieces never meet in one task.

    ``row`` numbers the pieces; its upper bits tell the task that wrote them.
    """
    part = pieces.withColumn("_part", F.shiftright("row", 33))
    inside = F.row_number().over(Window.partitionBy("length", "_part").orderBy("row")) - 1
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = part.groupBy("length", "_part").agg(F.count("*").alias("n")).withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return part.withColumn("_inside", inside).join(counts.drop("n"), ["length", "_part"]).withColumn("rank", F.col("_before") + F.col("_inside"))


def pack_documents(documents: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``doc_id, text`` rows into as few sequences of ``sequence_tokens`` as the method finds.

    A document is its token ids and a closing 0.  Longer ones are cut into full
    pieces, after a first that may be shorter.  Returns for each piece ``doc_id,
    piece, start, length, ids, sequence_id, offset``: a sequence is the ``ids``
    of its pieces by ``offset``.

    A null or empty text is its closing token alone.  Repeated rows and rows
    without an id are packed like any other.  The token ids are written once,
    below the checkpoint folder, and read from there.
    """
    spark = documents.sparkSession
    written = f"{shared_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokens = tokenise(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), vocabulary, sequence_tokens)
    tokens.withColumn("row", F.monotonically_increasing_id()).write.parquet(written)
    pieces = spark.read.parquet(written)
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    load = shared(spark, plan_sequences(histogram, sequence_tokens))
    ranked = ranked_by_length(pieces.select("row", "length")).select("row", "length", "rank")

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        plan = load()
        length, rank = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        scale = plan[:, 1].max() + 1
        at = np.searchsorted(plan[:, 0] * scale + plan[:, 1], length * scale + np.minimum(rank, scale - 1), side="right") - 1
        _, first, n, sequence, offset = plan[at].T
        times, side = np.divmod(rank - first, n)
        return [pa.array(sequence + times), pa.array(offset + side * length)]

    places = with_columns(ranked, [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())], place)
    return pieces.join(places.drop("length", "rank"), "row").drop("row")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its token ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    column = packed.columns.index("ids")

    def checksums(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = batch.column(column)
        values, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        return [pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())]

    found = with_columns(packed, [T.StructField("ids_crc32", T.LongType())], checksums)
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
