"""The image job on made-up scenes against a NumPy brute force of every stage."""

import hashlib
import itertools
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plain_rows import rows
from tessera.operators import tiles as tile_ops
from tessera.plans import image_jobs as ij

TILE = 500


def make_scenes():
    """Scene rows (all invented) covering the acceptance rules and tile relations."""
    rng = np.random.default_rng(5)
    a = rng.integers(0, 256, size=(1000, 1000, 4), dtype=np.uint8)
    b = rng.integers(0, 256, size=(500, 1000, 4), dtype=np.uint8)
    b[:, 500:] = b[:, :500]
    b[0:3, 500, 0] ^= 1  # right tile: a near copy of the left one
    flat = np.full((500, 500, 4), 77, dtype=np.uint8)
    dark = np.full((500, 500, 4), 200, dtype=np.uint8)
    dark[..., 3] = 0  # infrared all zero
    t0 = datetime(2005, 7, 12, 0, 43, 4)
    t1 = datetime(2006, 1, 1, 0, 0, 0)
    scenes = [
        (1, "/in/old/a.zip", "a.zip", t0, a),
        (2, "/in/new/a.zip", "a.zip", t1, a),  # same file delivered again, later
        (3, "/in/b.zip", "b.zip", t0, b),
        (4, "/in/c.zip", "c.zip", t0, flat),
        (5, "/in/d.zip", "d.zip", t0, dark),
        (6, "/in/e.zip", "e.zip", t0, None),
        (7, "/in/f.zip", "f.zip", t0, rng.integers(0, 256, size=(700, 700, 4), dtype=np.uint8)),
        (8, "/in/g.zip", "g.zip", t0, "short"),
    ]
    table = {k: [] for k in ["scene_id", "path", "file_name", "modified", "length", "height", "width", "raster"]}
    for sid, path, name, mod, img in scenes:
        if isinstance(img, str):
            h, w, raw = 500, 500, b"\x00" * 100
        elif img is None:
            h, w, raw = 500, 500, None
        else:
            h, w, raw = img.shape[0], img.shape[1], img.tobytes()
        for key, v in zip(table, [sid, path, name, mod, 1000 + sid, h, w, raw]):
            table[key].append(v)
    images = {name: img for _, _, name, _, img in scenes if isinstance(img, np.ndarray)}
    return table, images


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    base = tmp_path_factory.mktemp("scenes")
    table, _ = make_scenes()
    schema = pa.schema(
        [
            ("scene_id", pa.int64()),
            ("path", pa.string()),
            ("file_name", pa.string()),
            ("modified", pa.timestamp("us")),
            ("length", pa.int64()),
            ("height", pa.int32()),
            ("width", pa.int32()),
            ("raster", pa.binary()),
        ]
    )
    pq.write_table(pa.table(table, schema=schema), str(base / "scenes.parquet"))
    queries = pa.table(
        {"tile": ["a.zip-0", "b.zip-1", "missing.zip-3", "c.zip-0"], "priority": [1, 2, 3, 4]},
        schema=pa.schema([("tile", pa.string()), ("priority", pa.int32())]),
    )
    pq.write_table(queries, str(base / "query_tiles.parquet"))
    return str(base)


@pytest.fixture(scope="module")
def expected():
    """Per accepted tile: intensity, blocks, features, signature (NumPy)."""
    _, images = make_scenes()
    out = {}
    for name in ["a.zip", "b.zip", "c.zip", "d.zip"]:
        img = images[name].astype(np.int64)
        per_row = img.shape[1] // TILE
        for n in range((img.shape[0] // TILE) * per_row):
            r, c = divmod(n, per_row)
            part = img[r * TILE : (r + 1) * TILE, c * TILE : (c + 1) * TILE]
            inten = (((part[..., 0] + part[..., 1] + part[..., 2]) / 3.0) * (part[..., 3] / 100.0)).astype(np.int64)
            out[f"{name}-{n}"] = {"intensity": inten, "corner": tuple(int(v) for v in part[0, 0])}
    for tile, d in out.items():
        d.update(features_of(d["intensity"], factor=10, chunk=38))
    return out


def features_of(inten, factor, chunk):
    g = TILE // factor
    blocks = inten.reshape(g, factor, g, factor).sum(axis=(1, 3))
    diffs = np.concatenate([np.diff(blocks, axis=1).ravel(), np.diff(blocks.T, axis=1).ravel()])
    t = factor * factor
    feats = np.where(diffs > t, 1, np.where(diffs < -t, -1, 0))
    sig = "".join(
        hashlib.md5(feats[k * chunk : (k + 1) * chunk].astype("<i8").tobytes()).hexdigest()[16]
        for k in range(len(feats) // chunk)
    )
    return {"blocks": blocks.ravel(), "features": feats, "signature": sig}


def postings_of(sig, bands):
    width = len(sig) // bands
    return [sum(ord(ch) for ch in sig[b * width : (b + 1) * width]) % 128 for b in range(bands)]


def test_ingest_and_rejects(spark, folder):
    accepted = sorted(rows(ij.scene_ingest(spark, folder)))
    assert accepted == [
        (2, "a.zip", 1000, 1000, 4),
        (3, "b.zip", 500, 1000, 2),
        (4, "c.zip", 500, 500, 1),
        (5, "d.zip", 500, 500, 1),
    ]
    rejects = sorted(rows(ij.scene_rejects(spark, folder)))
    assert rejects == [
        (1, "/in/old/a.zip", "superseded"),
        (6, "/in/e.zip", "no_raster"),
        (7, "/in/f.zip", "bad_size"),
        (8, "/in/g.zip", "bad_size"),
    ]
    grid = {t: (sid, n, r, c) for t, sid, n, r, c in rows(ij.tile_split(spark, folder))}
    assert grid["b.zip-1"] == (3, 1, 0, 1) and grid["a.zip-3"] == (2, 3, 1, 1)
    assert len(grid) == 8


def test_pixels_blocks_features_signature(spark, folder, expected):
    inten = rows(ij.pixel_intensity(spark, folder).where("tile = 'b.zip-1'"))
    assert len(inten) == TILE * TILE
    grid = np.zeros((TILE, TILE), dtype=np.int64)
    for _, r, c, v in inten:
        grid[r, c] = v
    assert np.array_equal(grid, expected["b.zip-1"]["intensity"])
    blocks = dict(rows(ij.block_downscale(spark, folder)))
    features = dict(rows(ij.ternary_features(spark, folder)))
    signatures = dict(rows(ij.tile_signature(spark, folder)))
    assert set(blocks) == set(expected)
    for tile, d in expected.items():
        assert np.array_equal(np.array(blocks[tile]), d["blocks"]), tile
        assert np.array_equal(np.array(features[tile]), d["features"]), tile
        assert signatures[tile] == d["signature"], tile
    assert signatures["c.zip-0"] == signatures["d.zip-0"]  # flat tiles share a signature


def test_block_sums_from_pixel_rows_agree(spark, folder, expected):
    """The aggregate over pixel rows gives the same sums as the pass over the rasters."""
    scene = spark.read.parquet(f"{folder}/scenes.parquet").where("scene_id = 3")
    pixels = tile_ops.pixel_intensity(tile_ops.scene_pixels(tile_ops.valid_rasters(scene)))
    for factor in (10, 5):
        by_rows = {n: b for _, n, b in rows(tile_ops.block_sums(pixels, factor=factor))}
        passed = tile_ops.raster_pass(scene, ("blocks",), factor).where("tile_no is not null")
        in_task = {n: b for n, b in rows(passed.select("tile_no", "blocks"))}
        assert by_rows == in_task and set(in_task) == {0, 1}
    assert np.array_equal(np.array(in_task[1]), features_of(expected["b.zip-1"]["intensity"], 5, 154)["blocks"])


def test_corner_and_lookup(spark, folder, expected):
    corners = {t: (p, r, g, b, ir) for t, p, r, g, b, ir in rows(ij.tile_corner_pixel(spark, folder))}
    assert set(corners) == {"a.zip-0", "b.zip-1", "c.zip-0"}
    for tile, (_, *bands) in corners.items():
        assert tuple(bands) == expected[tile]["corner"]
    looked = {t: f for t, _, f in rows(ij.feature_lookup(spark, folder))}
    assert set(looked) == set(corners)
    assert np.array_equal(np.array(looked["b.zip-1"]), expected["b.zip-1"]["features"])


def test_lsh_postings_buckets_and_candidates(spark, folder, expected):
    posts = {(t, b): k for t, b, k in rows(ij.lsh_postings(spark, folder))}
    for tile, d in expected.items():
        for b, k in enumerate(postings_of(d["signature"], 16)):
            assert posts[(tile, b)] == k
    posts8 = {(t, b): k for t, b, k in rows(ij.lsh_postings_8(spark, folder))}
    assert posts8 == {(t, b): k for t, d in expected.items() for b, k in enumerate(postings_of(d["signature"], 8))}
    held = {}
    for (t, b), k in posts.items():
        held.setdefault((b, k), []).append(t)
    assert sorted(rows(ij.lsh_buckets(spark, folder))) == sorted((b, k, len(ts), tuple(sorted(ts))) for (b, k), ts in held.items())
    tiles = sorted(expected)
    brute = {}
    brute_text = {}
    for x, y in itertools.permutations(tiles, 2):
        sx, sy = expected[x]["signature"], expected[y]["signature"]
        agree = sum(p == q for p, q in zip(postings_of(sx, 16), postings_of(sy, 16)))
        same_text = sum(sx[b * 8 : b * 8 + 8] == sy[b * 8 : b * 8 + 8] for b in range(16))
        if agree:
            brute[(x, y)] = agree
        if same_text:
            brute_text[(x, y)] = same_text
    got = {(t, c): n for t, c, n in rows(ij.lsh_candidates(spark, folder))}
    assert got == brute
    assert got[("c.zip-0", "d.zip-0")] == 16
    got_text = {(t, c): n for t, c, n in rows(ij.lsh_candidates_band_text(spark, folder))}
    assert got_text == brute_text
    sets_ = {t: (p, c) for t, p, c in rows(ij.similar_tiles(spark, folder))}
    assert set(sets_) == {"a.zip-0", "b.zip-1", "c.zip-0"}
    for target, (_, cands) in sets_.items():
        assert list(cands) == sorted(y for (x, y) in brute if x == target)
    # each bucket with a query tile, and the tile of lowest priority number that owns it
    wanted = ["a.zip-0", "b.zip-1", "c.zip-0"]
    hit = {key: [q for q in wanted if q in ts] for key, ts in held.items() if set(wanted) & set(ts)}
    assert sorted(rows(ij.lsh_target_buckets(spark, folder))) == sorted((b, k, tuple(sorted(held[b, k]))) for b, k in hit)
    first = rows(ij.lsh_candidates_first_target(spark, folder))
    assert len(first) > 0 and sorted(first) == sorted({(q[0], t) for key, q in hit.items() for t in held[key] if t != q[0]})


def numpy_embedding(feats, k=10, rcond=1e-9):
    x = np.array(feats, dtype=np.float64)
    std = x.std(axis=0)
    z = np.divide(x - x.mean(axis=0), std, out=np.zeros_like(x), where=std > 0)
    u, s, _ = np.linalg.svd(z, full_matrices=False)
    kept = min(k, int(np.sum(s > rcond * s[0])))
    return z, u[:, :kept]


def test_zscore_svd_and_distances(spark, folder, expected):
    tiles = sorted(expected)
    z_np, u_np = numpy_embedding([expected[t]["features"] for t in tiles])
    z = dict(rows(ij.feature_zscore(spark, folder)))
    assert np.allclose(np.array([z[t] for t in tiles]), z_np, atol=1e-9)
    u = dict(rows(ij.svd_embed(spark, folder)))
    u_sp = np.array([u[t] for t in tiles])
    assert u_sp.shape == u_np.shape
    assert np.allclose(np.linalg.norm(u_sp, axis=0), 1.0, atol=1e-8)
    assert np.allclose(u_sp.T @ u_sp, np.eye(u_sp.shape[1]), atol=1e-8)
    peaks = u_sp[np.argmax(np.abs(u_sp), axis=0), np.arange(u_sp.shape[1])]
    assert np.all(peaks > 0)

    def dists(m):
        return np.linalg.norm(m[:, None, :] - m[None, :, :], axis=2)

    assert np.allclose(dists(u_sp), dists(u_np), atol=1e-7)
    ranked = rows(ij.similar_tile_distances(spark, folder))
    assert [r[2] for r in ranked] == sorted(r[2] for r in ranked)
    index = {t: i for i, t in enumerate(tiles)}
    d_np = dists(u_np)
    for target, cand, dist in ranked:
        assert abs(dist - round(d_np[index[target], index[cand]], 3)) < 1.5e-3
    pairs = rows(ij.all_candidate_distances(spark, folder))
    assert all(t < c for t, c, _, _ in pairs)
    flat = [r for r in pairs if (r[0], r[1]) == ("c.zip-0", "d.zip-0")]
    assert flat == [("c.zip-0", "d.zip-0", 16, 0.0)]


def test_grouped_embedding(spark, folder, expected):
    got = {t: (sid, u) for t, sid, u in rows(ij.svd_embed_grouped(spark, folder))}
    assert got["c.zip-0"][1] == () and got["d.zip-0"][1] == ()  # one-tile scenes
    tiles = [f"a.zip-{n}" for n in range(4)]
    _, u_np = numpy_embedding([expected[t]["features"] for t in tiles])
    u_sp = np.array([got[t][1] for t in tiles])
    assert np.allclose(np.abs(u_sp), np.abs(u_np), atol=1e-8)


def test_high_resolution(spark, folder, expected):
    hires = {}
    for tile, d in expected.items():
        hires[tile] = features_of(d["intensity"], factor=5, chunk=154)
    assert len(hires["a.zip-0"]["features"]) == 19800
    tiles = sorted(hires)
    _, u_np = numpy_embedding([hires[t]["features"] for t in tiles])
    index = {t: i for i, t in enumerate(tiles)}
    got = rows(ij.similar_tiles_hires(spark, folder))
    brute = set()
    for q in ("a.zip-0", "b.zip-1", "c.zip-0"):
        pq_ = postings_of(hires[q]["signature"], 4)
        for t in tiles:
            if t != q and any(a == b for a, b in zip(pq_, postings_of(hires[t]["signature"], 4))):
                brute.add((q, t))
    assert {(t, c) for t, c, _ in got} == brute
    for target, cand, dist in got:
        expected_dist = np.linalg.norm(u_np[index[target]] - u_np[index[cand]])
        assert abs(dist - round(expected_dist, 3)) < 1.5e-3


def test_candidate_pairs_on_made_up_signatures(spark):
    """Candidate pairs from postings against a brute force over every ordered pair."""
    from tessera.operators import lsh

    rng = np.random.default_rng(11)
    hexdigits = np.array(list("0123456789abcdef"))
    sigs = ["".join(rng.choice(hexdigits, 128)) for _ in range(30)]
    sigs.append(sigs[0])  # an exact copy
    sigs.append(sigs[1][:8][::-1] + sigs[1][8:])  # first band reordered: same bucket, other text
    sigs.append("0" * 128)
    sigs.append("0" * 128)
    df = spark.createDataFrame([(f"t{i:02d}", s) for i, s in enumerate(sigs)], "tile string, signature string")
    for key, buckets, part in (("bucket", 128, 5), ("bucket", 128, 1000), ("band_text", None, 1000)):
        got = sorted(rows(lsh.candidate_pairs(lsh.band_keys(df, buckets=buckets).checkpoint(), part_classes=part)))
        brute = []
        for (i, x), (j, y) in itertools.permutations(enumerate(sigs), 2):
            if key == "bucket":
                agree = sum(p == q for p, q in zip(postings_of(x, 16), postings_of(y, 16)))
            else:
                agree = sum(x[b * 8 : b * 8 + 8] == y[b * 8 : b * 8 + 8] for b in range(16))
            if agree:
                brute.append((f"t{i:02d}", f"t{j:02d}", agree))
        assert got == sorted(brute)
