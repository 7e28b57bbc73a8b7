"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a hash of each row's key.  All rows
start in one bucket; a bucket that holds more bytes than a shard may is split on
its next bit, and only such buckets are.  Which buckets those are follows from a
histogram of bytes by hash prefix, some tens of entries for each shard, so texts
are measured once and don't move until every row has its shard.

One round of splitting uses as many bits as the data need and a few to spare.
Rows that still crowd one directory entry, such as thousands of copies of one
key, go through further rounds with a new hash that tells copies apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_checkpoint_dir
from tessera.sources.tables import read_table

SHARD_BYTES = 64 << 20
SPARE_BITS = 5


def prefix(bits: Column | str, depth: Column) -> Column:
    """The leading ``depth`` bits of a 64-bit hash, as text of 0 and 1."""
    return F.substring(F.lpad(F.bin(bits), 64, "0"), F.lit(1), depth)


def split_round(rows: DataFrame, shard_bytes: int, most_bytes: int) -> DataFrame:
    """Split each ``bucket`` of ``rows`` by ``hash``; adds the shard's bits and whether it is still too large."""
    bits = min(48, max(1, (most_bytes // shard_bytes).bit_length() + SPARE_BITS))
    slotted = rows.withColumn("slot", prefix("hash", F.lit(bits)))
    slots = slotted.groupBy("bucket", "slot").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
    # every directory entry counts towards the buckets of all depths that it could belong to
    above = slots.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn("bits", F.substring("slot", F.lit(1), F.col("depth")))
    sizes = above.groupBy("bucket", "depth", "bits").agg(F.sum("n_bytes").alias("size"), F.sum("n").alias("n_rows"))
    too_large = sizes.where((F.col("size") > shard_bytes) & (F.col("n_rows") > 1)).select("bucket", "depth", "bits", F.lit(1).alias("large"))
    split = F.max(F.when(F.col("large") == 1, F.col("depth") + 1).otherwise(0))
    directory = above.join(too_large, ["bucket", "depth", "bits"], "left").groupBy("bucket", "slot").agg(split.alias("depth"))
    found = slotted.join(directory, ["bucket", "slot"])
    return found.withColumns({"bits": F.substring("slot", F.lit(1), F.col("depth")), "open": F.col("depth") > bits}).drop("slot", "depth")


def assign_shards(documents: DataFrame, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``documents`` with ``n_bytes`` and ``shard``; a shard holds at most ``shard_bytes`` of text.

    ``shard`` is the bucket's hash prefix; the bits of further rounds follow
    after a dot.  A single text that is larger than a shard has one to itself.

    Null texts take no bytes; rows without a key share one hash and are told
    apart like copies, as are repeated rows.  An empty table has no shards.
    Columns that bear the new names are replaced.  The rows are numbered and
    written once, below the checkpoint folder, so that each keeps its number.
    """
    spark = documents.sparkSession
    written = f"{shared_checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    documents.withColumn("_row", F.monotonically_increasing_id()).write.parquet(written)
    numbered = spark.read.parquet(written)
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    measured = numbered.select(F.col("_row").alias("row"), F.xxhash64(key).alias("key"), n_bytes).checkpoint()
    rows = measured.select("row", "key", "n_bytes", F.col("key").alias("hash"), F.lit("").alias("bucket"))
    done: DataFrame | None = None
    turn = 0
    while most := rows.groupBy("bucket").agg(F.sum("n_bytes").alias("size"), F.count("*").alias("n")).agg(F.max("size"), F.max("n")).first():
        if most[1] is None:
            break
        found = split_round(rows, shard_bytes, most[0]).checkpoint()
        named = found.withColumn("bucket", F.concat("bucket", "bits")).drop("bits")
        settled = named.where(~F.col("open")).select("row", "n_bytes", "bucket")
        done = settled if done is None else done.unionByName(settled)
        turn += 1
        rows = named.where("open").select(
            "row", "key", "n_bytes", F.xxhash64("key", "row", F.lit(turn)).alias("hash"), F.concat("bucket", F.lit(".")).alias("bucket")
        )
    if done is None:
        done = rows.select("row", "n_bytes", "bucket")
    shards = done.select(F.col("row").alias("_row"), "n_bytes", F.col("bucket").alias("shard"))
    return numbered.drop("n_bytes", "shard").join(shards, "_row").drop("_row")


def write_shards(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> None:
    """Write ``documents`` to the new folder ``path``, each shard to a folder of its own.

    Folders are named ``shard=s`` and the shard's bits, so that no reader takes
    the bits for a number.
    """
    sharded = assign_shards(documents, key, text, shard_bytes).withColumn("shard", F.concat(F.lit("s"), "shard"))
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_table(spark, folder, "documents")).select("doc_id", "n_bytes", "shard")
