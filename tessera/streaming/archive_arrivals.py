"""Scene archives as they arrive, each tile matched with the most similar one of a collection.

Every micro-batch decodes its archives once, sets those without a raster or with a bad
size aside and writes the matches of the others' tiles.  Its output lies in folders of
its own, which a repeated attempt replaces, so after a restart no archive is lost or
told twice.  Later deliveries of a file name are matched like first ones.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import tiles as t
from tessera.operators.closest_tiles import closest_tiles, comparable
from tessera.operators.common import stored
from tessera.plans.image_jobs import RASTER_BATCH, tile_measure
from tessera.session import shared_checkpoint_dir, table_path
from tessera.sources.scenes import Decoder, archive_files, archive_opener, scene_archives, tiff_zip_decoder
from tessera.streaming.arrivals import checkpoint_folder

MATCHES = "archive_id long, tile_no int, tile string, n_candidates long, match string, n_diff int"
REJECTS = "archive_id long, path string, reason string"


def arriving_archives(spark: SparkSession, folder: str, glob: str = "*.zip", max_files_per_trigger: int = 100) -> DataFrame:
    """``archive_id, path, modified, length, content`` of files arriving in ``folder`` or below it."""
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
    )
    modified = F.col("modificationTime").cast("timestamp_ntz").alias("modified")
    return files.select(F.xxhash64("path").alias("archive_id"), "path", modified, "length", "content")


def arriving_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ``scene_archives`` table of ``folder`` as a stream of its files."""
    # A pattern, as a stream can't start from the path of a single file.
    path = table_path(folder, "scene_archives").removesuffix("t") + "[t]"
    return spark.readStream.schema(scene_archives(spark, folder).schema).option("maxFilesPerTrigger", 1).parquet(path)


def match_archives(archives: DataFrame, collection: DataFrame, decoder: Decoder, matches: str, rejects: str) -> None:
    """Write the tile matches and the rejects of a batch of archives to two folders, in place of what they hold."""
    spark = archives.sparkSession
    scanned = stored(t.raster_pass(archive_files(archives), ("features", "signature"), opener=archive_opener(decoder)), RASTER_BATCH)
    status = t.scene_status(scanned.where("tile_no is null"))
    refused = status.where("reason in ('no_raster', 'bad_size')").select(F.col("scene_id").alias("archive_id"), "path", "reason")
    refused.write.mode("overwrite").parquet(rejects)
    tiles = scanned.where("tile_no is not null").select(F.col("scene_id").alias("archive_id"), "tile_no", "tile", "features", "signature")
    spark.createDataFrame([], MATCHES).write.mode("overwrite").parquet(matches)
    for found in closest_tiles(comparable(tiles), collection):
        found.write.mode("append").parquet(matches)


def start_tile_matches(
    archives: DataFrame, collection: DataFrame, table_folder: str, name: str = "tile_matches", once: bool = False, decoder: Decoder | None = None
) -> StreamingQuery:
    """Match the tiles of a stream of archives with ``collection``; read the results with :func:`tile_matches`.

    ``collection`` has ``tile, features, signature`` and stays as it is while the stream
    runs.  ``once`` processes what has arrived and stops.
    """
    held = stored(comparable(collection))
    decoder = decoder or tiff_zip_decoder(any_case=False)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        matches, rejects = (os.path.join(table_folder, part, f"batch_id={batch_id}") for part in ("matches", "rejects"))
        match_archives(batch, held, decoder, matches, rejects)

    checkpoint = checkpoint_folder(archives.sparkSession, name)
    writer = archives.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch).queryName(name)
    return (writer.trigger(availableNow=True) if once else writer).start()


def tile_matches(spark: SparkSession, table_folder: str) -> DataFrame:
    """``archive_id, tile_no, tile, n_candidates, match, n_diff`` of all tiles that have arrived."""
    return spark.read.schema(MATCHES).parquet(os.path.join(table_folder, "matches")).drop("batch_id")


def rejected_archives(spark: SparkSession, table_folder: str) -> DataFrame:
    """``archive_id, path, reason`` of the archives that were set aside."""
    return spark.read.schema(REJECTS).parquet(os.path.join(table_folder, "rejects")).drop("batch_id")


def incoming_tile_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The most similar tile of the stored scenes for each tile of the stored archives, read as a stream."""
    name = f"tile-matches-{uuid.uuid4().hex}"
    written = os.path.join(shared_checkpoint_dir(spark), name)
    collection = tile_measure(spark, folder, "features", "signature")
    start_tile_matches(arriving_archive_rows(spark, folder), collection, written, name=name, once=True).awaitTermination()
    return tile_matches(spark, written)
