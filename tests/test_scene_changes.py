"""Changes between successive deliveries of a scene against NumPy on made-up rasters."""

import os
from datetime import datetime

import numpy as np

from plain_rows import rows
from test_archives import tiff_bytes, zipped
from tessera.plans import image_jobs
from tessera.sources.scenes import SCENE_SCHEMA, archive_files, archive_opener, decoded_archives, tiff_zip_decoder


def deliveries():
    """(source, key, file name, day, image or None): re-deliveries in both sources, ties, other sizes, unusable rows."""
    rng = np.random.default_rng(8)

    def image(height, width):
        return rng.integers(0, 256, (height, width, 4), dtype=np.uint8)

    wide, tall = image(500, 1000), image(1000, 500)
    touched = wide.copy()
    touched[:10, 500:520] = 0  # two blocks of the second tile
    return [
        (0, 1, "a.zip", 1, wide),
        (1, 7, "a.zip", 2, wide),
        (0, 3, "a.zip", 3, touched),
        (1, 2, "a.zip", 3, tall),
        (1, 1, "a.zip", 3, image(1000, 1000)),
        (0, 4, "a.zip", 2, None),
        (1, 5, "a.zip", 2, image(500, 510)),
        (0, 5, "once.zip", 2, wide),
        (1, 6, "bad.zip", 2, None),
        (0, 6, "bad.zip", 3, wide),
    ]


def scene_rows(spark, given, source):
    data = [
        (key, f"/in/{key}/{name}", name, datetime(2020, 1, day), 9, *((None,) * 3 if image is None else (*image.shape[:2], image.tobytes())))
        for kind, key, name, day, image in given if kind == source
    ]
    return spark.createDataFrame(data, SCENE_SCHEMA)


def plain_changes(given):
    def blocks(image, r, c):
        part = image[r * 500 : r * 500 + 500, c * 500 : c * 500 + 500].astype(np.int64)
        intensity = (part[..., :3].sum(axis=2) / 3.0 * (part[..., 3] / 100.0)).astype(np.int64)
        return intensity.reshape(50, 10, 50, 10).sum(axis=(1, 3))

    usable = [d for d in given if d[4] is not None and d[4].shape[0] % 500 == 0 and d[4].shape[1] % 500 == 0]
    found = []
    for name in {d[2] for d in usable}:
        images = [d[4] for d in sorted((d for d in usable if d[2] == name), key=lambda d: (d[3], d[0], d[1]))]
        for version, (old, new) in enumerate(zip(images, images[1:]), 2):
            for r in range(min(old.shape[0], new.shape[0]) // 500):
                for c in range(min(old.shape[1], new.shape[1]) // 500):
                    step = blocks(new, r, c) - blocks(old, r, c)
                    found.append((name, version, r, c, int((abs(step) > 100).sum()), step.sum() / 250000))
    return sorted(found)


def test_changes_between_deliveries(spark):
    given = deliveries()
    reports = image_jobs.change_reports_of(scene_rows(spark, given, 0), scene_rows(spark, given, 1))
    found = sorted(rows(reports["scene_changes"]))
    assert found == plain_changes(given)
    assert [r[4:] for r in found if r[1] == 2] == [(0, 0.0), (0, 0.0)]
    assert [r[4] for r in found if r[1] == 3] == [0, 2]
    rejects = {(r[0], r[1], r[3]) for r in rows(reports["delivery_rejects"])}
    assert rejects == {("scenes", 4, "no_raster"), ("archives", 5, "bad_size"), ("archives", 6, "no_raster")}


def test_no_deliveries(spark):
    none = scene_rows(spark, [], 0)
    assert rows(image_jobs.change_reports_of(none, none)["scene_changes"]) == []


def test_changes_of_well_compressed_archives(spark, tmp_path):
    """40 made-up deliveries of a few kB, each with a flat raster of 16 MB: a task doesn't hold them together."""
    decode, noted = tiff_zip_decoder(), str(tmp_path / "held")

    def noting(content):
        with open("/proc/self/statm") as sizes, open(noted, "a") as held:
            held.write(f"{int(sizes.read().split()[1]) * os.sysconf('SC_PAGE_SIZE') >> 20}\n")
        return decode(content)

    files = [(k, f"/in/{k}/flat.zip", datetime(2020, 1, 1), 9, zipped({"a.tif": tiff_bytes(bytes([k]) * 16_000_000, 2000, 2000, deflate=True)})) for k in range(40)]
    table = spark.createDataFrame(files, "archive_id long, path string, modified timestamp_ntz, length long, content binary").coalesce(1)
    found = rows(image_jobs.change_reports_of(scene_rows(spark, [], 0), decoded_archives(table, noting))["scene_changes"])
    assert sorted(r[:4] for r in found) == [("flat.zip", k, r, c) for k in range(2, 41) for r in range(4) for c in range(4)]
    held = [int(mb) for mb in open(noted)]
    assert len(held) == 40 and max(held) - held[0] < 200


def test_changes_of_archives_opened_a_few_at_a_time(spark, tmp_path):
    """40 made-up archives of 1 MB in one task: it gets a few at a time, and measures them in the process that opens them."""
    rng, noted, setting = np.random.default_rng(3), str(tmp_path / "given"), "spark.sql.execution.arrow.maxBytesPerBatch"
    images = [rng.integers(0, 256, (500, 500, 4), dtype=np.uint8) for _ in range(40)]
    given = [(1, k, f"{k % 8}.zip", 1 + k // 8, image) for k, image in enumerate(images)] + [(1, 40, "0.zip", 9, None)]
    files = [
        (k, f"/in/{k}/{name}", datetime(2020, 1, day), 9, b"no archive" if image is None else zipped({"a.tif": tiff_bytes(image.tobytes(), 500, 500)}))
        for _, k, name, day, image in given
    ]
    table = spark.createDataFrame(files, "archive_id long, path string, modified timestamp_ntz, length long, content binary").coalesce(1)
    opened = archive_opener(tiff_zip_decoder())

    def noting(batches):
        for batch in batches:
            with open(noted, "a") as sizes:
                sizes.write(f"{batch.nbytes}\n")
            yield from opened([batch])

    before = spark.conf.get(setting)
    reports = image_jobs.change_reports_of(scene_rows(spark, [], 0), archive_files(table), noting)
    assert sorted(rows(reports["scene_changes"])) == plain_changes(given)
    assert [(r[0], r[1], r[3]) for r in rows(reports["delivery_rejects"])] == [("archives", 40, "no_raster")]
    sizes = [int(size) for size in open(noted)]
    assert sum(sizes) > 40_000_000 and max(sizes) < 8_000_000
    assert spark.conf.get(setting) == before
