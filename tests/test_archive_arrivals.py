"""Tiles of arriving archives against a plain comparison with the whole collection."""

import os
import uuid

import numpy as np

from plain_rows import rows
from test_archives import tiff_bytes, zipped
from tessera.operators import closest_tiles as c
from tessera.operators import lsh
from tessera.plans import image_jobs
from tessera.sources.scenes import SCENE_SCHEMA
from tessera.streaming import archive_arrivals as arrivals


def plain_matches(tiles, collection):
    """``tiles`` and ``collection`` map a key or name to (bucket of each band, features)."""
    found = {}
    for key, (keys, features) in tiles.items():
        near = [(int((features != f).sum()), name) for name, (k, f) in collection.items() if any(a == b for a, b in zip(keys, k))]
        found[key] = (len(near), *(min(near)[::-1] if near else (None, None)))
    return found


def test_closest_tiles_block_by_block(spark):
    """Made-up tiles in few buckets, with equal and nearly equal features."""
    rng = np.random.default_rng(6)
    seeds = rng.integers(-1, 2, (4, 4900))

    def made_up(n):
        features = seeds[rng.integers(0, 4, n)]
        features = np.where(rng.random((n, 4900)) < rng.choice([0, 0.001], (n, 1)), 0, features)
        return [(keys.tolist(), row) for keys, row in zip(rng.integers(0, 30, (n, 16)), features)]

    collection = {f"s{k}.zip-{k % 3}": tile for k, tile in enumerate(made_up(150))}
    tiles = {(k, k % 2): tile for k, tile in enumerate(made_up(23))}
    tiles[99, 0] = ([127] * 16, seeds[0])  # no candidate
    held = spark.createDataFrame([(n, k, f.tolist()) for n, (k, f) in collection.items()], "tile string, keys array<int>, features array<tinyint>").repartition(4)
    given = spark.createDataFrame(
        [(a, n, f"t{a}", k, f.tolist()) for (a, n), (k, f) in tiles.items()],
        "archive_id long, tile_no int, tile string, keys array<int>, features array<tinyint>",
    )
    found = [r for block in c.closest_tiles(given, held, block_tiles=10) for r in rows(block)]
    assert {r[:2]: r[3:] for r in found} == plain_matches(tiles, collection) and len(found) == len(tiles)


def measured(rows_df):
    """Bucket keys and features of every tile of scene rows, superseded ones too."""
    scanned = image_jobs.t.raster_pass(rows_df, ("features", "signature")).where("tile_no is not null")
    keyed = scanned.withColumn("keys", lsh.bucket_keys(scanned["signature"]))
    return {(r.scene_id, r.tile_no): (r.keys, np.array(r.features)) for r in keyed.collect()}


def test_stored_archives_as_a_stream(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    accepted = {r.scene_id: r.file_name for r in image_jobs.scene_ingest(spark, folder).collect()}
    collection = {f"{accepted[s]}-{n}": tile for (s, n), tile in measured(image_jobs.scenes(spark, folder)).items() if s in accepted}
    tiles = measured(image_jobs.archive_rows(spark, folder))
    found = rows(arrivals.incoming_tile_matches(spark, folder))
    assert {r[:2]: r[3:] for r in found} == plain_matches(tiles, collection) and len(found) == len(tiles) > 0


def test_archives_arriving_in_a_folder(spark, tmp_path):
    """A restart goes on with the archives that are new, sub-folders included."""
    rng = np.random.default_rng(1)
    first, second = (rng.integers(0, 256, (500, 500, 4), np.uint8).tobytes() for _ in range(2))
    scenes = spark.createDataFrame([(1, "/a/old.zip", "old.zip", None, 1, 500, 500, first)], SCENE_SCHEMA)
    collection = image_jobs.measured_tiles(scenes, ("features", "signature"))[0]
    source, out, name = tmp_path / "in", str(tmp_path / "out"), f"matches-{uuid.uuid4().hex}"
    (source / "late").mkdir(parents=True)

    def run():
        arrivals.start_tile_matches(arrivals.arriving_archives(spark, str(source)), collection, out, name=name, once=True).awaitTermination()
        return {r.tile: (r.match, r.n_diff) for r in arrivals.tile_matches(spark, out).collect()}, arrivals.tile_matches(spark, out).count()

    (source / "same.zip").write_bytes(zipped({"a.tif": tiff_bytes(first, 500, 500)}))
    assert run() == ({"same.zip-0": ("old.zip-0", 0)}, 1)
    (source / "late" / "same.zip").write_bytes(zipped({"a.tif": tiff_bytes(first, 500, 500)}))
    (source / "late" / "other.zip").write_bytes(zipped({"a.tif": tiff_bytes(second, 500, 500)}))
    (source / "late" / "broken.zip").write_bytes(b"made up: no archive")
    found, n = run()
    assert n == 3 and set(found) == {"same.zip-0", "other.zip-0"} and found["same.zip-0"] == ("old.zip-0", 0)
    assert [r.reason for r in arrivals.rejected_archives(spark, out).collect()] == ["no_raster"]
    assert run() == (found, n)

