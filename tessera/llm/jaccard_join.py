"""Near-duplicate documents: an exact Jaccard join of word-shingle sets by partition and pigeonhole.

Sets that are similar enough differ in at most a third of either's size.  All
shingles are hashed into segments, about two for each shingle of a set of that
size; sizes fall into bands that double, and a set near the lower end of its
band is also segmented as the band below does it.  Two similar sets then agree
in all but ``size / 3`` segments, so one more segment than that, chosen in an
order all sets share, is sure to hold an agreement.

Segments are chosen by cost: those whose shingles are rare in the corpus come
first, so that passages which thousands of documents share bring nobody
together.  A set whose shingles crowd into too few segments also indexes them
with each one shingle left out, which counts for two segments; if even that
isn't enough, each of its shingles by itself.  The costs come from a table of
counts over all documents whose size is fixed; they decide how much work there
is, never what is found.

Documents that share an index entry are candidates.  First each is compared with
one member of its group; linked documents become components.  Then members of
one group that are still in different components are compared with each other.
So large groups of near copies take work in proportion to their size, and no
link between components is missed.  Documents that share a long passage meet in
hundreds of groups.  Each knows its smallest groups in several orders; where two have one
of these in common they are compared there alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.textblocks import mix, run_starts, same_first, shared, slices_for, span_hashes, to_batch, word_blocks
from tessera.operators.common import checked_broadcast
from tessera.operators.components import connected_components
from tessera.session import shared_checkpoint_dir
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
COST_BITS = 20
COST_PARTS = 16
#: Up to this many ids with candidate sets, their texts are picked out where they are read.
BROADCAST_SETS = 1_000_000
#: Columns of a set's sketch, 64 bits each.
SKETCH = tuple(f"bits_{k}" for k in range(8))
SEGMENT_SALT = np.uint64(0xA0761D6478BD642F)
#: Each orders the groups, by their numbers after an exclusive or.
ORDERS = {f"least_{k}": int(x) for k, x in enumerate(np.random.default_rng(5).integers(-(2**63), 2**63, 12))}

ENTRIES = T.StructType(
    [
        T.StructField("slice", T.IntegerType()),
        T.StructField("sets", T.BinaryType()),  # uint64 each
        T.StructField("sizes", T.BinaryType()),  # int64 each
        T.StructField("counts", T.BinaryType()),  # int32 each, entries of each set
        T.StructField("keys", T.BinaryType()),  # uint64 each
    ]
)
GROUPS = T.StructType(
    [
        *(T.StructField(name, T.LongType()) for name in ("group", "leader", "member")),
        T.StructField("close", T.BooleanType()),
    ]
)
SURVEY = T.StructType(
    [
        *(T.StructField(name, T.LongType()) for name in ("id", "n_shingles", "name", *SKETCH)),
        T.StructField("sketch", T.BinaryType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("counts", T.BinaryType()),  # int64 each
    ]
)


class ShingleSets:
    """Distinct shingles of each row of a block, one row after another."""

    def __init__(self, rows: np.ndarray, shingles: np.ndarray, n_rows: int) -> None:
        order = np.argsort(rows.astype(np.uint64) << np.uint64(40) | shingles >> np.uint64(24), kind="stable")
        rows, shingles = rows[order], shingles[order]
        new = np.append(True, (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1]))[: len(rows)]
        self.rows, self.shingles = rows[new].astype(np.int64), shingles[new]
        self.bounds = np.searchsorted(self.rows, np.arange(n_rows + 1))
        self.sizes = np.diff(self.bounds)
        sums = np.append(np.uint64(0), np.cumsum(mix(self.shingles ^ SEGMENT_SALT)))
        #: One number for each distinct set; 0 for the empty one.
        self.names = mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]] + self.sizes.astype(np.uint64))
        self.names[self.sizes == 0] = 0


def shingle_sets(text: pa.Array, words: int) -> Iterator[tuple[int, ShingleSets]]:
    """First row and shingle sets of each block; fewer words than a shingle has are one shingle."""
    for block in word_blocks(text, lower=True):
        first, hashes = block.windows(words)
        bounds = block.first_words
        short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < words))
        whole = span_hashes(block.hashes, bounds[short], bounds[short + 1])
        yield block.first_row, ShingleSets(np.append(block.rows[first], short), np.append(hashes, whole), block.n_rows)


def index_entries(sets: ShingleSets, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``row, key`` of the index entries of every set."""
    rows, keys = [], []
    band = np.frexp(np.maximum(sets.sizes, 1))[1] - 1
    near_below = (band > 0) & (3 * sets.sizes < 4 << band)
    cost = costs[(sets.shingles >> np.uint64(64 - COST_BITS)).astype(np.int64)]
    for own, bands in ((np.ones(len(band), bool), band), (near_below, band - 1)):
        held = np.flatnonzero(own[sets.rows])
        if not len(held):
            continue
        row, shingle = sets.rows[held], sets.shingles[held]
        segment = mix(shingle) & ((np.uint64(2) << bands[row].astype(np.uint64)) - np.uint64(1))
        order = np.argsort(row << 40 | segment.astype(np.int64), kind="stable")
        row, shingle, segment, rarity = row[order], shingle[order], segment[order], cost[held][order]
        starts = run_starts(row << 40 | segment.astype(np.int64))
        size = np.diff(np.append(starts, len(row)))
        place = mix(segment + SEGMENT_SALT * (bands[row].astype(np.uint64) + np.uint64(1)))
        total = np.add.reduceat(shingle, starts)
        key, owner = mix(total + place[starts]), row[starts]
        least = np.minimum.reduceat(rarity, starts)
        # the rarest segments of each set, one more than may differ
        order = np.lexsort((key, least, owner))
        first = np.searchsorted(owner, np.arange(len(sets.sizes) + 1))
        rank = np.arange(len(order)) - first[owner[order]]
        needed = sets.sizes // 3 + 1
        chosen = order[rank < needed[owner[order]]]
        rows.append(owner[chosen])
        keys.append(key[chosen])
        few = np.diff(first) < needed
        if few.any():
            crowded = few[row] & (np.repeat(size, size) > 1)
            rows.append(row[crowded])
            keys.append(mix(np.repeat(total, size)[crowded] - shingle[crowded] + place[crowded]))
            weight = np.bincount(owner, np.minimum(size, 2), len(few))
            alone = (few & (weight < needed))[row]
            rows.append(row[alone])
            keys.append(mix(shingle[alone] ^ SEGMENT_SALT))
    if not rows:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(rows), np.concatenate(keys)


def sketches(sets: ShingleSets) -> np.ndarray:
    """For each set, whether an odd number of its shingles falls on each of 512 bits, as 8 numbers.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    bits = 64 * len(SKETCH)
    place = sets.rows * bits + (mix(sets.shingles) >> np.uint64(32)).astype(np.int64) % bits
    odd = np.bincount(place, minlength=bits * len(sets.sizes)).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(-1, len(SKETCH))


def scaled_sketches(sets: ShingleSets) -> pa.Array:
    """The same with as many bits as each set's size asks for, one to two for each shingle.

    The number of bits is a power of two, so the longer of two sketches can be
    folded to the length of the other.
    """
    bits = np.maximum(np.int64(1) << np.frexp(np.maximum(sets.sizes, 1))[1].astype(np.int64), 8)
    first = np.append(0, np.cumsum(bits))
    place = first[sets.rows] + ((mix(sets.shingles) >> np.uint64(32)).astype(np.int64) & (bits[sets.rows] - 1))
    count = np.zeros(first[-1], np.uint8)
    np.add.at(count, place, np.uint8(1))
    buffers = [None, pa.py_buffer((first // 8).astype(np.int32)), pa.py_buffer(np.packbits(count & 1))]
    return pa.Array.from_buffers(pa.binary(), len(bits), buffers)


def differing_bits(x: np.ndarray, y: np.ndarray) -> int:
    """In how many bits two scaled sketches differ, the longer one folded."""
    while len(x) != len(y):
        if len(x) < len(y):
            x, y = y, x
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def survey(rows: DataFrame, words: int) -> DataFrame:
    """One pass over ``id, text``: outline of each document's set, and each task's counts of shingles.

    Rows with ``part`` hold counts by the leading bits of the shingles' hashes,
    the others size, name and sketch of a set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COST_BITS, np.int64)
        for batch in batches:
            ids = batch.column(0)
            for first, sets in shingle_sets(batch.column(1), words) if batch.num_rows else ():
                counts += np.bincount((sets.shingles >> np.uint64(64 - COST_BITS)).astype(np.int64), minlength=len(counts))
                n = len(sets.sizes)
                empty = [pa.nulls(n, t) for t in (pa.int32(), pa.binary())]
                names = pa.array(sets.names.view(np.int64), mask=sets.sizes == 0)
                bits = map(pa.array, sketches(sets).T)
                yield pa.RecordBatch.from_arrays([ids.slice(first, n), pa.array(sets.sizes), names, *bits, scaled_sketches(sets), *empty], names=SURVEY.names)
        if counts.any():
            parts = [(*[None] * (4 + len(SKETCH)), k, part.tobytes()) for k, part in enumerate(counts.reshape(COST_PARTS, -1))]
            yield to_batch(parts, SURVEY.names, [*[pa.int64()] * (3 + len(SKETCH)), pa.binary(), pa.int32(), pa.binary()])

    return rows.mapInArrow(run, SURVEY)


def shingle_costs(counts: DataFrame) -> np.ndarray:
    """How common shingles are over all documents, by the leading bits of their hash: 0 for the rarest.

    The tasks' counts are added up in parts; a table of fixed size reaches the driver.
    """
    schema = "part int, counts binary"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield to_batch([(k, s.tobytes()) for k, s in sums.items()], ["part", "counts"], [pa.int32(), pa.binary()])

    table = np.zeros((COST_PARTS, (1 << COST_BITS) // COST_PARTS), np.int64)
    for part, held in counts.select("part", "counts").repartitionById(COST_PARTS, F.col("part")).mapInArrow(add, schema).collect():
        table[part] = np.frombuffer(held, np.int64)
    return np.minimum(4 * np.log2(1 + table.ravel()), 255).astype(np.uint8)


def indexed_sets(texts: DataFrame, words: int, costs: np.ndarray, n_slices: int) -> DataFrame:
    """Index entries of all sets, dealt to slices by key; a set that repeats inside a block is indexed once."""
    load = shared(texts.sparkSession, costs)
    types = [pa.int32(), *[pa.binary()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in shingle_sets(batch.column(0), words) if batch.num_rows else ():
                once = np.zeros(len(sets.sizes), bool)
                once[np.unique(sets.names, return_index=True)[1]] = True
                row, key = index_entries(sets, load())
                row, key = row[once[row]], key[once[row]]
                shard = ((key >> np.uint64(32)) * np.uint64(n_slices) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(shard * len(once) + row, kind="stable")
                shard, row, key = shard[order], row[order], key[order]
                runs = run_starts(shard * len(once) + row)
                ends = np.append(runs, len(key))
                counts = np.diff(ends).astype(np.int32)
                cuts = np.append(run_starts(shard[runs]), len(runs))
                rows = [
                    (int(shard[runs[a]]), sets.names[row[runs[a:b]]].tobytes(), sets.sizes[row[runs[a:b]]].tobytes(), counts[a:b].tobytes(), key[ends[a] : ends[b]].tobytes())
                    for a, b in zip(cuts[:-1], cuts[1:])
                ]
                yield to_batch(rows, ENTRIES.names, types)

    return texts.mapInArrow(run, ENTRIES)


def shard_groups(keys: np.ndarray, names: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """``group, leader, member, close`` of the sets that share a key of one slice."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    order = order[(np.append(same, False) | np.append(False, same))[: len(order)]]
    order = order[np.lexsort((names[order], keys[order]))]
    keys, names, sizes = keys[order], names[order], sizes[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (names[1:] != names[:-1]))[: len(keys)]
    keys, names, sizes = keys[new], names[new], sizes[new]
    starts = run_starts(keys)
    count = np.diff(np.append(starts, len(keys)))
    # groups of the same members are one
    group = mix(np.add.reduceat(mix(names), starts)) if len(starts) else keys
    once = np.zeros(len(starts), bool)
    once[np.unique(group, return_index=True)[1]] = True
    once &= count > 1
    first = np.repeat(starts, count)
    held = np.repeat(once, count) & (np.arange(len(keys)) != first)
    small, big = np.minimum(sizes, sizes[first]), np.maximum(sizes, sizes[first])
    found = [np.repeat(group, count), names[first], names, 4 * small >= 3 * big]
    yield from (column[held] for column in found)


def candidate_groups(entries: DataFrame) -> DataFrame:
    """Sets that share an index entry, each beside the first of its group; ``entries`` are sorted by slice.

    ``close`` says that their sizes allow a link.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = {"sets": np.uint64, "sizes": np.int64, "counts": np.int32, "keys": np.uint64}
        for table in same_first(batches):
            names, sizes, counts, keys = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in packed.items())
            group, leader, member, close = shard_groups(keys, np.repeat(names, counts), np.repeat(sizes, counts))
            arrays = [pa.array(c.view(np.int64)) for c in (group, leader, member)] + [pa.array(close)]
            yield pa.RecordBatch.from_arrays(arrays, names=GROUPS.names)

    return entries.mapInArrow(run, GROUPS)


def sets_of(rows: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``name, shingles`` (sorted, packed) of the sets named in ``wanted`` (``id, name``)."""
    few = checked_broadcast(wanted, BROADCAST_SETS)
    held = rows.join(wanted if few is None else few, "id").select("text", "name")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).to_numpy(zero_copy_only=False)
            for first, sets in shingle_sets(batch.column(0), words) if batch.num_rows else ():
                found = sets.names.view(np.int64)
                # rows that repeat an id may hold other texts
                same = np.flatnonzero(found == names[first : first + len(found)])
                rows = [(int(found[k]), sets.shingles[sets.bounds[k] : sets.bounds[k + 1]].tobytes()) for k in same]
                yield to_batch(rows, ["name", "shingles"], [pa.int64(), pa.binary()])

    return held.mapInArrow(run, "name long, shingles binary")


def may_be_similar(first: str, second: str) -> Column:
    """Whether two outlines allow a link: sets this similar differ in at most a seventh of their sizes' sum."""
    bits = sum((F.bit_count(F.col(f"{first}.{s}").bitwiseXOR(F.col(f"{second}.{s}"))) for s in SKETCH), F.lit(0))
    return 7 * bits <= F.col(f"{first}.n_shingles") + F.col(f"{second}.n_shingles")


def pairs_by_sketch(pairs: DataFrame, profile: DataFrame, outlines: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose scaled sketches allow a link; few others of any size are left."""
    named = pairs.select(F.col("a").alias("name")).unionByName(pairs.select(F.col("b").alias("name"))).distinct()
    wanted = named.join(outlines, "name").select("id", "name").checkpoint()
    few = checked_broadcast(wanted, BROADCAST_SETS)
    held = profile.select("id", "name", "n_shingles", "sketch").join(wanted if few is None else few, ["id", "name"])
    first = held.select(F.col("name").alias("a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("first"))
    second = held.select(F.col("name").alias("b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("second"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            sketched = zip(batch.column(3), batch.column(4))
            bits = [differing_bits(*(np.frombuffer(s.as_buffer(), np.uint8) for s in both)) for both in sketched]
            yield batch.select([0, 1]).filter(pa.array(7 * np.array(bits, np.int64) <= sizes))

    joined = pairs.join(first, "a").join(second, "b").select("a", "b", F.expr("n_a + n_b"), "first", "second")
    return joined.mapInArrow(run, "a long, b long").distinct().checkpoint()


def similar_pairs(pairs: DataFrame, rows: DataFrame, profile: DataFrame, outlines: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets' intersection is at least ``percent`` of their union.

    Sketches rule out most pairs; only the sets of the others are made again
    from their texts and compared.
    """
    pairs = pairs_by_sketch(pairs, profile, outlines)
    named = pairs.select(F.col("a").alias("name")).unionByName(pairs.select(F.col("b").alias("name"))).distinct()
    sets = sets_of(rows, named.join(outlines, "name").select("id", "name"), words).checkpoint()
    first = sets.select(F.col("name").alias("a"), F.col("shingles").alias("first"))
    second = sets.select(F.col("name").alias("b"), F.col("shingles").alias("second"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return pairs.join(first, "a").join(second, "b").select("a", "b", "first", "second").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_column, n_shingles, component_id`` for every document.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least 0.75; ``component_id`` is the smallest id
    that links lead to.  Words are runs of anything but ASCII white space,
    compared without regard to ASCII case.  A text of fewer words is one shingle.

    Null and empty texts have no shingles and no links.  Rows without an id are
    linked with nothing and have no component.  Rows that repeat an id are
    documents of their own with a common id.
    """
    spark = documents.sparkSession
    shared_checkpoint_dir(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    surveyed = survey(rows, words).checkpoint()
    profile = surveyed.where("part is null").withColumn("name", F.when(F.col("id").isNotNull(), F.col("name")))
    costs = shingle_costs(surveyed.where("part is not null"))
    entries = indexed_sets(rows.where("id is not null").select("text"), words, costs, shards * slices_for(rows, "text", shards))
    groups = candidate_groups(entries.repartitionById(shards, F.col("slice") % shards).sortWithinPartitions("slice")).checkpoint()

    outline = [F.any_value(c).alias(c) for c in ("n_shingles", *SKETCH)]
    outlines = profile.where("name is not null").groupBy("name").agg(F.min("id").alias("id"), *outline).checkpoint()
    pairs = groups.where("close").select(F.col("leader").alias("a"), F.col("member").alias("b")).distinct()
    pairs = pairs.join(outlines.alias("x"), F.col("a") == F.col("x.name")).join(outlines.alias("y"), F.col("b") == F.col("y.name"))
    pairs = pairs.where(may_be_similar("x", "y")).groupBy("b").agg(F.min("a").alias("a")).select("a", "b").checkpoint()
    links = similar_pairs(pairs, rows, profile, outlines, words, PERCENT).checkpoint()
    roots = connected_components(links)

    # members of one group that are still apart
    members = groups.select("group", F.col("member").alias("name")).unionByName(groups.select("group", F.col("leader").alias("name"))).distinct()
    apart = members.join(roots.withColumnRenamed("node", "name"), "name", "left").select("group", "name", F.coalesce("root", "name").alias("root"))
    split = apart.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("group")
    apart = apart.join(split, "group").checkpoint()
    least = apart.groupBy("name").agg(*(F.min(F.col("group").bitwiseXOR(F.lit(x))).alias(k) for k, x in ORDERS.items()))
    apart = apart.join(least.join(outlines, "name"), "name")
    known = (F.when(F.col(f"x.{k}") == F.col(f"y.{k}"), F.col(f"x.{k}").bitwiseXOR(F.lit(x))) for k, x in ORDERS.items())
    here = F.coalesce(*known, "x.group") == F.col("x.group")
    across = (F.col("x.group") == F.col("y.group")) & (F.col("x.root") < F.col("y.root")) & here & may_be_similar("x", "y")
    others = apart.alias("x").join(apart.alias("y"), across).select(F.least("x.name", "y.name").alias("a"), F.greatest("x.name", "y.name").alias("b"))
    others = others.distinct().join(pairs, ["a", "b"], "left_anti").checkpoint()
    if not others.isEmpty():
        roots = connected_components(links.unionByName(similar_pairs(others, rows, profile, outlines, words, PERCENT)).checkpoint())

    named = outlines.join(roots.withColumnRenamed("node", "name"), "name", "left").select("name", "id", F.coalesce("root", "name").alias("root"))
    smallest = named.groupBy("root").agg(F.min("id").alias("component_id"))
    component = named.join(smallest, "root").select("name", "component_id")
    found = profile.join(component, "name", "left")
    return found.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def remove_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-duplicates, with its own columns.

    Rows without an id stay; rows that repeat an id stay or go together.
    """
    later = near_duplicates(documents).where("component_id < doc_id").select("doc_id").distinct().checkpoint()
    few = checked_broadcast(later, BROADCAST_SETS)
    return documents.join(later if few is None else few, "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The size of each document's shingle set and its group of near-duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"))
