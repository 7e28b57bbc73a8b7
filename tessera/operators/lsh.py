"""Locality-sensitive hashing of tile signatures: bands, buckets and candidate pairs.

A signature is cut into ``bands`` equal bands; a band's bucket is its additive
character hash modulo ``buckets`` (or the exact band text).  Tiles sharing a
(band, bucket) are candidates.

Candidate pairs come from an equi-join on (band, key), never a cross product.
Every posting carries the keys of all bands, so a pair that shares several buckets
is told in the first of them and nowhere else, with the number of bands that agree.
Tiles whose keys are all equal (flat or duplicated tiles, which share every
bucket) are first collapsed into one class, so the join runs over distinct keys
and only the final expansion produces one row per pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import additive_bucket
from tessera.operators.common import stored

BUCKETS = 128
#: Classes of tiles in one part of a bucket, about; fuller buckets are joined part by part.
PART_CLASSES = 20_000


def band_texts(signature: Column, bands: int, width: int) -> Column:
    """Array of the ``bands`` consecutive ``width``-character pieces of a signature."""
    pieces = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.substr(signature, b * width + 1, F.lit(width))
    )
    # A reference outside the lambda keeps the signature from being recomputed per band.
    return F.when(F.length(signature) >= F.lit(bands * width), pieces)


def bucket_keys(signature: Column, bands: int = 16, sig_len: int = 128, buckets: int | None = BUCKETS) -> Column:
    """The bucket of each band of a signature, or its exact text without ``buckets``."""
    texts = band_texts(signature, bands, sig_len // bands)
    return texts if buckets is None else F.transform(texts, lambda text: additive_bucket(text, buckets))


def band_keys(signatures: DataFrame, bands: int = 16, sig_len: int = 128, buckets: int | None = BUCKETS) -> DataFrame:
    """``tile, keys``: the :func:`bucket_keys` of each tile's signature."""
    return signatures.select("tile", bucket_keys(F.col("signature"), bands, sig_len, buckets).alias("keys"))


def postings(signatures: DataFrame, bands: int = 16, sig_len: int = 128, buckets: int = BUCKETS) -> DataFrame:
    """``tile, band, bucket``: one row per tile and band, bucket by additive hash."""
    return band_keys(signatures, bands, sig_len, buckets).select("tile", F.posexplode("keys").alias("band", "bucket"))


def postings_band_text(signatures: DataFrame, bands: int = 16, sig_len: int = 128) -> DataFrame:
    """``tile, band, band_text``: one row per tile and band, keyed by the exact band text."""
    return band_keys(signatures, bands, sig_len, None).select("tile", F.posexplode("keys").alias("band", "band_text"))


def buckets_of(posts: DataFrame, key: str = "bucket") -> DataFrame:
    """``band, <key>, n, tiles``: every non-empty bucket with its sorted tiles (uncapped)."""
    return posts.groupBy("band", key).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("tile")).alias("tiles")
    )


def _small(df: DataFrame, broadcast: bool) -> DataFrame:
    return F.broadcast(df) if broadcast else df


def target_postings(posts: DataFrame, targets: DataFrame, broadcast: bool = False) -> DataFrame:
    """Postings of the target tiles (``targets`` has ``tile``, optionally ``priority``).

    ``broadcast`` says the caller checked that ``targets`` is small; the
    target-side tables derived from it are then at most ``bands`` times larger
    and are broadcast too.
    """
    return posts.join(_small(targets, broadcast), "tile")


def target_buckets(posts: DataFrame, targets: DataFrame, key: str = "bucket", broadcast: bool = False) -> DataFrame:
    """``band, <key>, tiles`` of the buckets holding at least one target tile."""
    hit = target_postings(posts, targets.select("tile"), broadcast).select("band", key).distinct()
    kept = posts.join(_small(hit, broadcast), ["band", key], "left_semi")
    return kept.groupBy("band", key).agg(F.sort_array(F.collect_list("tile")).alias("tiles"))


def candidate_pairs(tiles: DataFrame, bands: int = 16, part_classes: int = PART_CLASSES) -> DataFrame:
    """``tile, candidate, n_bands``: ordered pairs of different tiles agreeing in >= 1 band.

    ``tiles`` has ``tile, keys`` (:func:`band_keys`), stored by the caller.
    Symmetric; ``n_bands`` counts the bands whose keys agree.  Buckets are few, so
    with many tiles each is full: one side of the join is dealt to parts, the
    other goes to all of them.
    """
    classes = stored(tiles.select("keys").distinct())
    parts = 1 + classes.count() // part_classes
    posted = classes.select("keys", F.posexplode("keys").alias("band", "key"))
    left = posted.withColumn("part", F.pmod(F.xxhash64("keys"), F.lit(parts)))
    right = posted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))
    same = [F.col("a.band") == F.col("b.band"), F.col("a.key") == F.col("b.key"), F.col("a.part") == F.col("b.part")]
    agree = reduce(Column.bitwiseOR, (F.when(F.get("a.keys", F.lit(k)) == F.get("b.keys", F.lit(k)), 1 << k).otherwise(0) for k in range(bands)))
    met = left.alias("a").join(right.alias("b"), reduce(Column.__and__, same)).select(
        F.col("a.keys").alias("ka"), F.col("b.keys").alias("kb"), F.col("a.band").alias("band"), agree.alias("agree")
    )
    # no lower bit than the band's own
    first = F.expr("agree & -agree = shiftleft(1, band)")
    class_pairs = met.where(first).select("ka", "kb", F.bit_count("agree").alias("n_bands"))
    members = tiles.select("tile", F.col("keys").alias("ka"))
    others = tiles.select(F.col("tile").alias("candidate"), F.col("keys").alias("kb"))
    pairs = class_pairs.join(members, "ka").join(others, "kb")
    return pairs.where(F.col("tile") != F.col("candidate")).select("tile", "candidate", "n_bands")


def target_candidates(posts: DataFrame, targets: DataFrame, key: str = "bucket", broadcast: bool = False) -> DataFrame:
    """``target, candidate``: distinct other tiles sharing a bucket with each target tile."""
    hits = target_postings(posts, targets.select("tile"), broadcast).select(F.col("tile").alias("target"), "band", key)
    near = posts.join(_small(hits, broadcast), ["band", key]).where(F.col("tile") != F.col("target"))
    return near.select("target", F.col("tile").alias("candidate")).distinct()


def candidate_sets(posts: DataFrame, targets: DataFrame, key: str = "bucket", broadcast: bool = False) -> DataFrame:
    """``target, priority, candidates``: sorted candidates of every existing target (empty if none)."""
    existing = targets.join(posts.select("tile").distinct(), "tile", "left_semi")
    found = target_candidates(posts, existing, key, broadcast).groupBy("target").agg(
        F.sort_array(F.collect_list("candidate")).alias("candidates")
    )
    joined = existing.select(F.col("tile").alias("target"), "priority").join(found, "target", "left")
    empty = F.array().cast("array<string>")
    return joined.select("target", "priority", F.coalesce(F.col("candidates"), empty).alias("candidates"))


def first_target_candidates(posts: DataFrame, targets: DataFrame, key: str = "bucket", broadcast: bool = False) -> DataFrame:
    """``target, candidate``: each bucket goes to its smallest-priority target only.

    Every other tile of such a bucket, other targets included, is a candidate
    of that target; rows are distinct over all bands.
    """
    owners = (
        target_postings(posts, targets.select("tile", "priority"), broadcast)
        .groupBy("band", key)
        .agg(F.min_by("tile", F.struct("priority", "tile")).alias("target"))
    )
    near = posts.join(_small(owners, broadcast), ["band", key]).where(F.col("tile") != F.col("target"))
    return near.select("target", F.col("tile").alias("candidate")).distinct()
