"""The image job: scene archives -> tiles -> features -> LSH candidates -> SVD distances.

Every function takes ``(spark, folder)`` where the folder holds the ``scenes``
and ``query_tiles`` tables.  The heavy stage, from rasters to features, reads the
raster column once per job (:func:`measured_tiles`); its small rows are stored and
shared by the LSH and SVD branches.  Lookups of a few query tiles read only the
scenes that hold them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import lsh, near_tiles, scene_changes as changes, svd
from tessera.operators import tiles as t
from tessera.operators.common import checked_broadcast, stored, without_ids
from tessera.sources.scenes import archive_files, archive_opener, decoded_archives, query_tiles, scene_archives, scenes, tiff_zip_decoder

# File name lists up to this size are pushed into the scene scan as a filter, so
# Parquet row groups of other scenes are skipped (lookups of a few query tiles).
PUSHED_SCENES = 10_000
# Ids of superseded scenes broadcast at a time.
BROADCAST_SCENES = 2_000_000
# Bytes of rasters or archives that a raster pass is handed at a time: a few scenes, or one large one.
RASTER_BATCH = 4 * 1024 * 1024


@dataclass(frozen=True)
class Resolution:
    """Feature settings: downscale factor, signature chunk, LSH bands."""

    factor: int = t.FACTOR
    chunk: int = t.CHUNK
    bands: int = 16

    @property
    def grid(self) -> int:
        return t.TILE // self.factor

    @property
    def n_features(self) -> int:
        return 2 * self.grid * (self.grid - 1)


DEFAULT = Resolution()
HIGH = Resolution(factor=5, chunk=154, bands=4)


def status(spark: SparkSession, folder: str) -> DataFrame:
    """Every scene row with its acceptance status."""
    return t.scene_status(scenes(spark, folder))


def scene_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted scenes (valid raster and size, latest delivery per file name) with tile counts."""
    return t.accepted_scenes(status(spark, folder))


def scene_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Scene rows the image jobs cannot use, with the reason."""
    return t.scene_rejects(status(spark, folder))


def tile_split(spark: SparkSession, folder: str) -> DataFrame:
    """The 500 x 500 tiles of every accepted scene, numbered row-major."""
    return t.tile_grid(scene_ingest(spark, folder))


def measured_tiles(
    rows: DataFrame, wanted: tuple[str, ...], res: Resolution = DEFAULT, opener: Callable | None = None
) -> tuple[DataFrame, DataFrame]:
    """The accepted tiles of any scene rows with the ``wanted`` measures, and the status of every row.

    Tiles have ``tile, scene_id, tile_no`` and one column for each measure
    (:data:`tessera.operators.tiles.MEASURES`).  Both come from one stored pass over
    the rasters, so they can be read again at little cost.  ``opener`` is for rows of
    files that are opened in that pass (:func:`tessera.operators.tiles.raster_pass`).
    """
    scanned = stored(t.raster_pass(rows, wanted, res.factor, res.chunk, opener=opener), RASTER_BATCH)
    status = t.scene_status(scanned.where("tile_no is null"))
    tiles = scanned.where("tile_no is not null").select("tile", "scene_id", "tile_no", *wanted)
    return _without_superseded(tiles, status), status


def _without_superseded(rows: DataFrame, status: DataFrame) -> DataFrame:
    return without_ids(rows, status.where("reason = 'superseded'").select("scene_id"), "scene_id", BROADCAST_SCENES)


def tile_measure(spark: SparkSession, folder: str, *wanted: str, res: Resolution = DEFAULT) -> DataFrame:
    """``tile, scene_id, tile_no`` and measures of every accepted tile."""
    return measured_tiles(scenes(spark, folder), wanted, res)[0]


def pixel_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Intensity of every pixel of every accepted tile."""
    outdated = stored(status(spark, folder).where("reason = 'superseded'"))
    return t.tile_intensities(_without_superseded(scenes(spark, folder), outdated))


def block_downscale(spark: SparkSession, folder: str) -> DataFrame:
    """Block sums of every accepted tile at factor 10."""
    return tile_measure(spark, folder, "blocks").select("tile", "blocks")


def ternary_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 4,900 ternary difference features of every accepted tile."""
    return tile_measure(spark, folder, "features").select("tile", F.col("features").cast("array<int>").alias("features"))


def tile_signature(spark: SparkSession, folder: str) -> DataFrame:
    """The 128-character signature of every accepted tile."""
    return tile_measure(spark, folder, "signature").select("tile", "signature")


def duplicate_tile_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate tiles of the whole collection, so that one of each can be kept."""
    return near_tiles.near_duplicate_groups(tile_measure(spark, folder, "features"))


def change_reports_of(scene_rows: DataFrame, archives: DataFrame, opener: Callable | None = None) -> dict[str, DataFrame]:
    """``scene_changes`` between successive deliveries of a file name, and ``delivery_rejects``.

    Both arguments are scene rows; ``archives`` are decoded ones, from a table
    (:func:`archive_rows`) or a folder (:func:`tessera.sources.scenes.read_scene_archives`),
    or with an ``opener`` files that are opened where their rasters are measured.
    Rasters are read once; deliveries without one or with a bad size are the rejects.
    """
    stored_scenes = t.raster_pass(scene_rows, ("blocks",)).withColumn("source", F.lit("1 scenes"))
    delivered = t.raster_pass(archives, ("blocks",), opener=opener).withColumn("source", F.lit("2 archives"))
    scanned = stored(stored_scenes.unionByName(delivered), RASTER_BATCH)
    status = t.scene_status(scanned.where("tile_no is null"), carry=("source",))
    tiles = scanned.where("tile_no is not null").select("source", "scene_id", "tile_no", "blocks")
    rejects = status.where("reason in ('no_raster', 'bad_size')").select(F.substring("source", 3, 8).alias("source"), "scene_id", "path", "reason")
    return {"scene_changes": changes.tile_changes(tiles, changes.delivery_versions(status)), "delivery_rejects": rejects}


def change_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Both results of :func:`change_reports_of` over the stored scenes and archive files."""
    return change_reports_of(scenes(spark, folder), *_unopened_archives(spark, folder))


def scene_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in each tile from one delivery of a scene to the next."""
    return change_reports(spark, folder)["scene_changes"]


# Query lists up to this many tiles are broadcast with their postings.
BROADCAST_QUERIES = 100_000


def _queries(spark: SparkSession, folder: str) -> tuple[DataFrame, bool]:
    """The query tiles and whether they are small enough to broadcast."""
    queries = query_tiles(spark, folder).select("tile", "priority")
    return queries, checked_broadcast(queries, BROADCAST_QUERIES) is not None


def _query_scenes(spark: SparkSession, folder: str, queries: DataFrame, small: bool) -> DataFrame:
    """Scene rows whose file name a query tile names (tile ``<file_name>-<n>``).

    A row's status depends only on the rows sharing its file name, so the
    status of these rows alone is exact for the query tiles; the other
    scenes' rasters are never read.  A short name list becomes a filter on
    the scan, a longer one a semi-join.
    """
    names = queries.select(F.regexp_extract("tile", r"^(.*)-[0-9]+$", 1).alias("file_name")).distinct()
    fetched = names.limit(PUSHED_SCENES + 1).collect()
    rows = scenes(spark, folder)
    if len(fetched) <= PUSHED_SCENES:
        return rows.where(F.col("file_name").isin([r["file_name"] for r in fetched]))
    return rows.join(F.broadcast(names) if small else names, "file_name", "left_semi")


def _query_measures(spark: SparkSession, folder: str, measure: str) -> DataFrame:
    """``tile, priority`` and a measure of each existing query tile; only scenes of their names are read."""
    queries, small = _queries(spark, folder)
    found, _ = measured_tiles(_query_scenes(spark, folder, queries, small), (measure,))
    return found.join(F.broadcast(queries) if small else queries, "tile").select("tile", "priority", measure)


def _looked_up(tiles: DataFrame) -> DataFrame:
    return tiles.select("tile", "priority", F.col("features").cast("array<int>").alias("features"))


def _corner_bands(tiles: DataFrame) -> DataFrame:
    return tiles.select("tile", "priority", *(F.get("corner", F.lit(k)).alias(band) for k, band in enumerate(("r", "g", "b", "ir"))))


def feature_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vector of each existing query tile."""
    return _looked_up(_query_measures(spark, folder, "features"))


def tile_corner_pixel(spark: SparkSession, folder: str) -> DataFrame:
    """Band values of the top-left pixel of each existing query tile."""
    return _corner_bands(_query_measures(spark, folder, "corner"))


# ---------------------------------------------------------------- LSH

def _signatures(spark: SparkSession, folder: str) -> DataFrame:
    return tile_measure(spark, folder, "signature")


def _postings(spark: SparkSession, folder: str) -> DataFrame:
    return lsh.postings(_signatures(spark, folder))


def lsh_postings(spark: SparkSession, folder: str) -> DataFrame:
    """16 bands of 8 signature characters per tile, each hashed to one of 128 buckets."""
    return _postings(spark, folder)


def lsh_postings_8(spark: SparkSession, folder: str) -> DataFrame:
    """8 bands of 16 signature characters per tile, each hashed to one of 128 buckets."""
    return lsh.postings(_signatures(spark, folder), bands=8)


def lsh_postings_band_text(spark: SparkSession, folder: str) -> DataFrame:
    """16 bands per tile keyed by their exact 8-character text."""
    return lsh.postings_band_text(_signatures(spark, folder))


def lsh_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty (band, bucket) with its size and sorted tiles."""
    return lsh.buckets_of(_postings(spark, folder))


def lsh_target_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The (band, bucket)s holding at least one existing query tile, with all their tiles."""
    queries, small = _queries(spark, folder)
    return lsh.target_buckets(_postings(spark, folder), queries, broadcast=small)


def lsh_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """All ordered pairs of different tiles sharing a bucket in at least one band."""
    return lsh.candidate_pairs(stored(lsh.band_keys(_signatures(spark, folder))))


def lsh_candidates_band_text(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs whose band texts agree in at least one band."""
    return lsh.candidate_pairs(stored(lsh.band_keys(_signatures(spark, folder), buckets=None)))


def lsh_candidates_first_target(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates under the first-target-wins rule: a bucket belongs to its top-priority query tile."""
    queries, small = _queries(spark, folder)
    return lsh.first_target_candidates(_postings(spark, folder), queries, broadcast=small)


def similar_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted LSH candidates of every existing query tile (empty when it has none)."""
    queries, small = _queries(spark, folder)
    return lsh.candidate_sets(_postings(spark, folder), queries, broadcast=small)


# ---------------------------------------------------------------- SVD and distances


def feature_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Every tile's features standardised per column over all tiles."""
    return svd.zscore(tile_measure(spark, folder, "features").select("tile", "features"), "features").select("tile", "z")


def svd_embed(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-dimensional (at most) embedding of every tile: rows of the leading left singular vectors."""
    return svd.svd_embed(tile_measure(spark, folder, "features"), "tile", "features")


def svd_embed_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Per-scene embedding: each scene's tiles z-scored and decomposed on their own."""
    return svd.svd_embed_grouped(tile_measure(spark, folder, "features"), "scene_id", "tile", "features")


def _distances(pairs: DataFrame, embedding: DataFrame, left: str, right: str) -> DataFrame:
    """Pairs with the Euclidean distance of their embeddings, rounded to 3 decimals."""
    a = embedding.select(F.col("tile").alias(left), F.col("u").alias("u_a"))
    b = embedding.select(F.col("tile").alias(right), F.col("u").alias("u_b"))
    joined = pairs.join(a, left).join(b, right)
    squared = F.aggregate(F.zip_with("u_a", "u_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, d: s + d)
    return joined.select("*", F.bround(F.sqrt(squared), 3).alias("dist")).drop("u_a", "u_b")


def ranked_distances_of(tiles: DataFrame, queries: DataFrame, res: Resolution = DEFAULT) -> DataFrame:
    """Embedding distances from query tiles to their LSH candidates, given all tiles' ``features`` and ``signature``."""
    small = checked_broadcast(queries, BROADCAST_QUERIES) is not None
    pairs = lsh.target_candidates(lsh.postings(tiles, bands=res.bands), queries, broadcast=small)
    ranked = _distances(pairs, svd.svd_embed(tiles, "tile", "features"), "target", "candidate")
    return ranked.select("target", "candidate", "dist").orderBy("dist", "target", "candidate")


def similar_tile_distances(spark: SparkSession, folder: str, res: Resolution = DEFAULT) -> DataFrame:
    """Distance in the SVD embedding from each query tile to each LSH candidate, nearest first."""
    return ranked_distances_of(tile_measure(spark, folder, "features", "signature", res=res), query_tiles(spark, folder), res)


def similar_tiles_hires(spark: SparkSession, folder: str) -> DataFrame:
    """The same at factor 5: 19,800 features, chunks of 154, 4 bands of 32 characters."""
    return similar_tile_distances(spark, folder, HIGH)


def archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scene rows decoded from the stored archive files."""
    return decoded_archives(scene_archives(spark, folder), tiff_zip_decoder(any_case=False))


def _unopened_archives(spark: SparkSession, folder: str) -> tuple[DataFrame, Callable]:
    """The stored archive files and the opener that gives :func:`archive_rows` of them."""
    return archive_files(scene_archives(spark, folder)), archive_opener(tiff_zip_decoder(any_case=False))


def archive_status(rows: DataFrame, tile: int = t.TILE) -> DataFrame:
    """Every decoded archive with its size, tiles, a digest of its pixels and whether the jobs accept it."""
    status = t.scene_status(rows.withColumn("raster_md5", F.md5("raster")), carry=("raster_md5",))
    usable = F.col("reason").isNull() | (F.col("reason") == "superseded")
    n_tiles = (F.col("height") / tile).cast("int") * (F.col("width") / tile).cast("int")
    return status.select(
        F.col("scene_id").alias("archive_id"),
        "path",
        "file_name",
        "height",
        "width",
        F.when(usable, n_tiles).alias("n_tiles"),
        F.when(usable, F.col("raster_md5")).alias("raster_md5"),
        F.coalesce("reason", F.lit("accepted")).alias("status"),
    )


def scene_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every file of the archive folder: accepted, or why not."""
    return archive_status(archive_rows(spark, folder))


def archive_tile_distances(spark: SparkSession, folder: str) -> DataFrame:
    """The image job from archive files to ranked distances between query tiles and their candidates."""
    files, opener = _unopened_archives(spark, folder)
    tiles, _ = measured_tiles(files, ("features", "signature"), opener=opener)
    return ranked_distances_of(tiles, query_tiles(spark, folder))


def all_candidate_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding distance of every unordered LSH candidate pair over all tiles."""
    tiles = tile_measure(spark, folder, "features", "signature")
    pairs = lsh.candidate_pairs(stored(lsh.band_keys(tiles))).where(F.col("tile") < F.col("candidate"))
    return _distances(pairs, svd.svd_embed(tiles, "tile", "features"), "tile", "candidate").select("tile", "candidate", "n_bands", "dist")


def similarity_reports_of(rows: DataFrame, queries: DataFrame, res: Resolution = DEFAULT) -> dict[str, DataFrame]:
    """Every output of the image job for any scene rows, all from one pass over their rasters.

    ``scene_rejects``, ``query_corner_pixels``, ``query_features``,
    ``similar_tiles`` (candidate sets) and ``similar_tile_distances``.
    """
    tiles, status = measured_tiles(rows, ("corner", "features", "signature"), res)
    small = checked_broadcast(queries, BROADCAST_QUERIES) is not None
    looked_up = tiles.join(F.broadcast(queries) if small else queries, "tile")
    return {
        "scene_rejects": t.scene_rejects(status),
        "query_corner_pixels": _corner_bands(looked_up),
        "query_features": _looked_up(looked_up),
        "similar_tiles": lsh.candidate_sets(lsh.postings(tiles, bands=res.bands), queries, broadcast=small),
        "similar_tile_distances": ranked_distances_of(tiles, queries, res),
    }


def similarity_reports(spark: SparkSession, folder: str, res: Resolution = DEFAULT) -> dict[str, DataFrame]:
    """Every output of the image job over the stored scenes."""
    return similarity_reports_of(scenes(spark, folder), query_tiles(spark, folder).select("tile", "priority"), res)


def archive_reports_of(rows: DataFrame, queries: DataFrame) -> dict[str, DataFrame]:
    """Every output of the image job for decoded archives, and ``accepted_scenes`` with their rasters.

    The decoded rows are stored first, so each archive is decoded once.
    """
    rows = stored(rows)
    found = similarity_reports_of(rows, queries)
    rejected = found["scene_rejects"].select("scene_id")
    return {"accepted_scenes": without_ids(rows, rejected, "scene_id", BROADCAST_SCENES), **found}


def archive_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every output of the image job over the stored archive files."""
    return archive_reports_of(archive_rows(spark, folder), query_tiles(spark, folder).select("tile", "priority"))
