"""Reading scene archives and blog folders from files, against the stored tables they were written from."""

import hashlib
import io
import os
import struct
import zipfile
import zlib

import numpy as np

from plain_rows import rows
from test_tiles import features_of, make_scenes, numpy_embedding, postings_of
from tessera.operators import tiles as tile_ops
from tessera.plans import blog_jobs, image_jobs
from tessera.plans.reports import write_tables
from tessera.sources.blogs import read_blog_folder
from tessera.sources.scenes import decoded_archives, read_scene_archives, tiff_zip_decoder


def tiff_bytes(raster: bytes, height: int, width: int, order: str = "<", deflate: bool = False, strips: int = 2) -> bytes:
    """A baseline TIFF of 4 interleaved 8-bit samples per pixel, in ``strips`` strips."""
    rows_per_strip = -(-height // strips)
    row_bytes = width * 4
    pieces = [raster[r * row_bytes : min(height, r + rows_per_strip) * row_bytes] for r in range(0, height, rows_per_strip)]
    if deflate:
        pieces = [zlib.compress(p) for p in pieces]
    n = len(pieces)
    entries = 11
    ifd_at = 8
    extra_at = ifd_at + 2 + 12 * entries + 4
    bits_at, offsets_at, counts_at = extra_at, extra_at + 8, extra_at + 8 + 4 * n
    data_at = counts_at + 4 * n
    offsets = []
    pos = data_at
    for p in pieces:
        offsets.append(pos)
        pos += len(p)

    def entry(tag, kind, count, value):
        if kind == 3 and count == 1:
            return struct.pack(order + "HHIH2x", tag, kind, count, value)
        return struct.pack(order + "HHII", tag, kind, count, value)

    head = (b"II" if order == "<" else b"MM") + struct.pack(order + "HI", 42, ifd_at)
    fields = [
        entry(256, 4, 1, width),
        entry(257, 4, 1, height),
        entry(258, 3, 4, bits_at),
        entry(259, 3, 1, 8 if deflate else 1),
        entry(262, 3, 1, 2),
        entry(273, 4, n, offsets[0]) if n == 1 else entry(273, 4, n, offsets_at),
        entry(277, 3, 1, 4),
        entry(278, 4, 1, rows_per_strip),
        entry(279, 4, n, len(pieces[0])) if n == 1 else entry(279, 4, n, counts_at),
        entry(284, 3, 1, 1),
        entry(338, 3, 1, 2),
    ]
    ifd = struct.pack(order + "H", entries) + b"".join(fields) + struct.pack(order + "I", 0)
    tail = struct.pack(order + "4H", 8, 8, 8, 8) + struct.pack(order + f"{n}I", *offsets)
    tail += struct.pack(order + f"{n}I", *[len(p) for p in pieces])
    return head + ifd + tail + b"".join(pieces)


def zipped(members: dict) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def test_decoder_layouts():
    rng = np.random.default_rng(3)
    image = rng.integers(0, 256, size=(7, 5, 4), dtype=np.uint8)
    raw = image.tobytes()
    decode = tiff_zip_decoder()
    for order in "<>":
        for deflate in (False, True):
            for strips in (1, 3):
                archive = zipped({"readme.txt": b"x", "scene.TIF": tiff_bytes(raw, 7, 5, order, deflate, strips)})
                assert decode(archive) == (7, 5, raw)
    assert decode(zipped({"notes.txt": b"no raster here"})) is None
    # a made-up three-sample image: not the four-band layout, so its size is known but no pixels
    three = tiff_bytes(raw, 7, 5).replace(struct.pack("<HHIH2x", 277, 3, 1, 4), struct.pack("<HHIH2x", 277, 3, 1, 3))
    assert decode(zipped({"a.tif": three})) == (7, 5, b"")


def memory_telling_decoder():
    """A made-up decoder of small archives with large rasters; the height tells the MB that its process holds."""

    def decode(content: bytes) -> tuple[int, int, bytes]:
        with open("/proc/self/statm") as sizes:
            pages = int(sizes.read().split()[1])
        return pages * os.sysconf("SC_PAGE_SIZE") >> 20, 1, b"\x01" * (16 << 20)

    return decode


def test_archives_leave_before_the_next_is_decoded(spark):
    """A task holds the raster of one archive, not those of a batch."""
    columns = "id archive_id", "concat('/in/', id, '.zip') path", "timestamp_ntz'2020-01-01' modified", "9L length", "binary('made up') content"
    decoded = decoded_archives(spark.range(0, 40, 1, 1).selectExpr(*columns), memory_telling_decoder())
    held = [r["height"] for r in decoded.select("height").collect()]
    assert len(held) == 40 and max(held) - held[0] < 200


def test_archive_files_leave_before_the_next_is_decoded(spark, tmp_path):
    for k in range(40):
        (tmp_path / f"{k}.zip").write_bytes(b"made up")
    together = {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}
    for key, value in together.items():
        spark.conf.set(key, value)
    try:
        decoded = read_scene_archives(spark, str(tmp_path), memory_telling_decoder())
        held = [r["height"] for r in decoded.select("height").collect()]
    finally:
        for key in together:
            spark.conf.unset(key)
    assert len(held) == 40 and max(held) - held[0] < 200


def test_scene_archives_round_trip(spark, data_dir, tmp_path):
    """Archives written from the stored rasters decode to the same rows and block sums."""
    folder = os.path.join(data_dir, "sf0.001")
    stored = spark.read.parquet(f"{folder}/scenes.parquet").where("raster IS NOT NULL")
    source = stored.select("scene_id", "file_name", "height", "width", "raster").collect()
    assert source
    delivery = tmp_path / "delivery"
    for i, (_, name, height, width, raster) in enumerate(source):
        data = zipped({"image.tif": tiff_bytes(bytes(raster), height, width, deflate=i % 2 == 1)})
        for sub, when in (("early", 1_100_000_000), ("late", 1_200_000_000)):
            target = delivery / sub / name
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(data)
            os.utime(target, (when, when))
    (delivery / "late" / "empty.zip").write_bytes(zipped({"readme.txt": b"made up: an archive without a raster"}))
    decoded = read_scene_archives(spark, str(delivery), tiff_zip_decoder())
    got = {(r["path"].split("/")[-2], r["file_name"]): r for r in decoded.collect()}
    for _, name, height, width, raster in source:
        for sub in ("early", "late"):
            row = got[(sub, name)]
            assert (row["height"], row["width"]) == (height, width)
            assert bytes(row["raster"]) == bytes(raster)
    assert got[("late", "empty.zip")]["raster"] is None
    status = {(r["path"].split("/")[-2], r["path"].split("/")[-1]): r["reason"] for r in tile_ops.scene_status(decoded).collect()}
    assert status[("late", "empty.zip")] == "no_raster"
    for _, name, *_ in source:
        assert status[("early", name)] == "superseded" and status[("late", name)] is None
    late = decoded.where("path LIKE '%/late/%' AND raster IS NOT NULL")
    from_files, from_table = (
        sorted(rows(tile_ops.raster_pass(scenes, ("blocks",)).where("tile_no is not null").select("tile", "blocks"))) for scenes in (late, stored)
    )
    assert from_files == from_table and from_files


def test_blog_folder_round_trip(spark, data_dir, tmp_path):
    """A folder written from the stored blog files gives the same monthly series."""
    folder = os.path.join(data_dir, "odd")
    stored = spark.read.parquet(f"{folder}/blog_files.parquet").select("file_name", "content").collect()
    blog_dir = tmp_path / "blogs"
    blog_dir.mkdir()
    for name, content in stored:
        (blog_dir / name).write_bytes(content.encode("utf-8"))
    files = read_blog_folder(spark, str(blog_dir), glob="*")
    assert sorted(rows(files.select("file_name", "content"))) == sorted((n, c) for n, c in stored)
    from_folder = sorted(rows(blog_jobs.industry_series_of(files)))
    from_table = sorted(rows(blog_jobs.industry_month_series(spark, folder)))
    assert from_folder == from_table and from_folder


def test_stored_archives(spark, data_dir):
    """Status, size and pixels of each stored archive against one read of it in plain Python."""
    folder = os.path.join(data_dir, "sf0.01")
    decode = tiff_zip_decoder(any_case=False)
    stored = spark.read.parquet(f"{folder}/scene_archives.parquet").collect()
    decoded = {r["archive_id"]: decode(bytes(r["content"])) for r in stored}
    latest = {}
    for r in sorted(stored, key=lambda r: (r["modified"], r["archive_id"])):
        found = decoded[r["archive_id"]]
        if found and found[0] % 500 == 0 and found[1] % 500 == 0:
            latest[r["path"].rsplit("/", 1)[-1]] = r["archive_id"]
    expected = set()
    for r in stored:
        name = r["path"].rsplit("/", 1)[-1]
        height, width, raster = decoded[r["archive_id"]] or (None, None, None)
        if raster is None:
            n_tiles, digest, status = None, None, "no_raster"
        elif height % 500 or width % 500 or not raster:
            n_tiles, digest, status = None, None, "bad_size"
        else:
            n_tiles, digest = height // 500 * (width // 500), hashlib.md5(raster).hexdigest()
            status = "accepted" if latest[name] == r["archive_id"] else "superseded"
        expected.add((r["archive_id"], r["path"], name, height, width, n_tiles, digest, status))
    assert set(rows(image_jobs.scene_archive_ingest(spark, folder))) == expected


def test_damaged_archives():
    whole = zipped({"a.tif": tiff_bytes(bytes(7 * 5 * 4), 7, 5)})
    assert tiff_zip_decoder()(whole) == (7, 5, bytes(7 * 5 * 4))
    assert tiff_zip_decoder()(whole[: len(whole) // 2]) is None
    assert tiff_zip_decoder()(b"") is None
    assert tiff_zip_decoder(any_case=False)(zipped({"a.TIF": tiff_bytes(bytes(140), 7, 5)})) is None


def test_archive_folder_to_written_results(spark, tmp_path):
    """Every result of the image job, written from a folder of archives, against NumPy."""
    table, images = make_scenes()
    for k, (path, modified, height, width, raster) in enumerate(zip(*(table[c] for c in ("path", "modified", "height", "width", "raster")))):
        whole = raster is not None and len(raster) == height * width * 4
        file = tmp_path / path[1:]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(zipped({"note.txt": b"made up", **({"image.tif": tiff_bytes(raster, height, width)} if whole else {})}))
        os.utime(file, (modified.timestamp(),) * 2)
    queries = [("a.zip-0", 1), ("b.zip-1", 2), ("missing.zip-3", 3), ("c.zip-0", 4)]
    decoded = read_scene_archives(spark, str(tmp_path / "in"), tiff_zip_decoder())
    found = image_jobs.archive_reports_of(decoded, spark.createDataFrame(queries, "tile string, priority int"))
    got = {name: rows(spark.read.parquet(path)) for name, path in write_tables(found, str(tmp_path / "out")).items()}

    accepted = {name: images[name] for name in ("a.zip", "b.zip", "c.zip", "d.zip")}
    assert sorted((r[2], bytes(r[7])) for r in got["accepted_scenes"]) == sorted((n, i.tobytes()) for n, i in accepted.items())
    assert sorted(r[2] for r in got["scene_rejects"]) == ["bad_size", "no_raster", "no_raster", "superseded"]
    tiles = {}
    for name, image in accepted.items():
        per_row = image.shape[1] // 500
        for n in range(image.shape[0] // 500 * per_row):
            part = image[n // per_row * 500 :, n % per_row * 500 :][:500, :500].astype(np.int64)
            intensity = (part[..., :3].sum(axis=2) / 3.0 * (part[..., 3] / 100.0)).astype(np.int64)
            tiles[f"{name}-{n}"] = {"corner": tuple(part[0, 0].tolist()), **features_of(intensity, 10, 38)}
    wanted = [q for q in queries if q[0] in tiles]
    assert sorted(got["query_corner_pixels"]) == sorted((*q, *tiles[q[0]]["corner"]) for q in wanted)
    assert sorted(got["query_features"]) == sorted((*q, tuple(tiles[q[0]]["features"].tolist())) for q in wanted)
    posts = {t: postings_of(d["signature"], 16) for t, d in tiles.items()}
    near = {q: sorted(t for t in tiles if t != q and any(a == b for a, b in zip(posts[q], posts[t]))) for q, _ in wanted}
    assert sorted(got["similar_tiles"]) == sorted((q, p, tuple(near[q])) for q, p in wanted)
    names = sorted(tiles)
    u = dict(zip(names, numpy_embedding([tiles[t]["features"] for t in names])[1]))
    distances = {(q, t): float(np.linalg.norm(u[q] - u[t])) for q in near for t in near[q]}
    assert {r[:2] for r in got["similar_tile_distances"]} == set(distances)
    assert all(abs(d - distances[q, t]) <= 0.00051 for q, t, d in got["similar_tile_distances"])
