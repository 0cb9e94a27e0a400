import json
import math
import random

from pyspark.sql import functions as F

from stridegrid.functions.geo import haversine_py
from stridegrid.functions.text import slug
from stridegrid.operators import spatial
from stridegrid.schemas import DISTRICT_FEATURES, ZONES


def _square(x0, y0, size, hole=None):
    ring = [[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]
    return [ring] + ([hole] if hole else [])


def _features(spark, polys):
    rows = [(i, {"name": name, "district_code": None}, {"type": "Polygon", "coordinates": json.dumps(p)})
            for i, (name, p) in enumerate(polys)]
    return spark.createDataFrame(rows, DISTRICT_FEATURES)


def _geo(spark, polys):
    geom = spatial.read_zone_geometry(_features(spark, polys))
    zones = spark.createDataFrame([(slug_py(n), n, None, 0, 1, None) for n, _ in polys], ZONES)
    return spatial.zone_geometry(spatial.match_zone_geometry(geom, zones)), zones


def slug_py(name):
    return "zona-" + name.lower()


def test_slug_folds_accents_and_punctuation(spark):
    df = spark.createDataFrame([("el Botànic",), ("l'Amistat",), ("Penya-roja",), ("Sàrria-Alt",), ("l'Ermita de Dalt",)], "n string")
    got = [r[0] for r in df.select(slug(F.col("n"))).collect()]
    assert got == ["zona-el-botanic", "zona-lamistat", "zona-penyaroja", "zona-sarriaalt", "zona-lermita-de-dalt"]


def test_centroid_counts_closing_vertex(spark):
    geo, _ = _geo(spark, [("a", _square(0.0, 0.0, 1.0))])
    r = spatial.zone_centroids(geo).first()
    assert (round(r["lat"], 12), round(r["lon"], 12)) == (0.4, 0.4)


def test_adjacency_corner_contact(spark):
    geo, _ = _geo(spark, [("a", _square(0.0, 0.0, 1.0)), ("b", _square(1.0, 1.0, 1.0)), ("c", _square(5.0, 5.0, 1.0))])
    edges = {(r["zone_id"], r["neighbor_id"]): r["shared"] for r in spatial.zone_adjacency(geo).collect()}
    assert edges == {("zona-a", "zona-b"): 1, ("zona-b", "zona-a"): 1}


def test_point_in_polygon_boundary_and_hole(spark):
    hole = [[0.4, 0.4], [0.6, 0.4], [0.6, 0.6], [0.4, 0.6], [0.4, 0.4]]
    geo, zones = _geo(spark, [("a", _square(0.0, 0.0, 1.0, hole))])
    pts = spark.createDataFrame(
        [(1, 0.2, 0.2), (2, 0.5, 0.5), (3, 0.0, 0.5), (4, 0.4, 0.5), (5, 2.0, 2.0), (6, 0.0, 0.0)],
        "seq long, latitude double, longitude double",
    )
    got = {r["seq"]: r["zone_id"] for r in spatial.locate_points(pts, geo, zones).collect()}
    assert got == {1: "zona-a", 2: None, 3: None, 4: None, 5: None, 6: None}


def test_nearest_zone_is_exact_far_away(spark):
    cents = spark.createDataFrame([("z1", 40.0, -3.9), ("z2", 40.05, -3.95), ("z3", 41.0, -3.0)], "zone_id string, lat double, lon double")
    pts = spark.createDataFrame([(1, 40.01, -3.9), (2, 60.0, 10.0), (3, 40.06, -3.96)], "seq long, latitude double, longitude double")
    got = {r["seq"]: r["zone_id"] for r in spatial.nearest_zone(pts, cents).collect()}
    assert got == {1: "z1", 2: "z3", 3: "z2"}


def test_cut_polygons_hold_the_same_points_as_whole_ones(spark):
    """Stars with a hole, over a grid of any width, against ray casting over all edges."""
    rng = random.Random(5)
    polys = []
    for i in range(6):
        cx, cy = rng.uniform(0, 2), rng.uniform(-1, 1)
        star = [[round(cx + r * math.cos(t * math.pi / 9), 5), round(cy + r * math.sin(t * math.pi / 9), 5)] for t in range(18) for r in [rng.uniform(0.3, 1)]]
        hole = [[cx - 0.1, cy - 0.1], [cx + 0.1, cy - 0.1], [cx, cy + 0.1]]
        polys.append((f"p{i}", [star + star[:1], hole + hole[:1]]))
    points = [(i, rng.uniform(-2, 2), rng.uniform(-1, 3)) for i in range(2000)] + [(2000, polys[0][1][0][3][1], polys[0][1][0][3][0])]

    def odd(ring, x, y):
        return sum((a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0] for a, b in zip(ring, ring[1:])) % 2 == 1

    expected = {}
    for seq, y, x in points:
        inside = [f"zona-{n}" for n, (outer, hole) in polys if [x, y] not in outer and odd(outer, x, y) and not odd(hole, x, y)]
        expected[seq] = min(inside, default=None)
    geo, zones = _geo(spark, polys)
    pts = spark.createDataFrame(points, "seq long, latitude double, longitude double")
    for cell in (None, 0.07, 3.0):
        assert {r.seq: r.zone_id for r in spatial.locate_points(pts, geo, zones, cell).collect()} == expected


def test_nearest_zone_matches_all_distances(spark):
    rng = random.Random(6)
    cents = [(f"z{i:02}", rng.gauss(40, 0.05), rng.gauss(-3.7, 0.05)) for i in range(40)] + [("z98", -17.0, 179.9), ("z99", 40.0, -3.7), ("z97", 40.0, -3.7)]
    points = [(i, rng.gauss(40, 0.1), rng.gauss(-3.7, 0.1)) for i in range(500)]
    points += [(1000 + i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(100)] + [(2000, -17.0, -179.99), (2001, 40.0, -3.7), (2002, 40.0, 356.3)]

    def away(lat, lon, c):
        a, b = math.radians(lat), math.radians(c[1])
        return math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(c[2] - lon) / 2) ** 2

    pts = spark.createDataFrame([*points, (3000, None, 1.0)], "seq long, latitude double, longitude double")
    got = {r.seq: r.zone_id for r in spatial.nearest_zone(pts, spark.createDataFrame(cents, "zone_id string, lat double, lon double")).collect()}
    assert got.pop(3000) is None
    assert got.pop(2002) in ("z97", "z99")  # equal but for rounding of the turned angle
    assert got == {seq: min(cents, key=lambda c: (away(lat, lon, c), c[0]))[0] for seq, lat, lon in points if seq != 2002}


def test_far_tiles_meet_only_the_nearest_edge_of_the_centroids(spark):
    cents = [(f"z{x:02}{y:02}", 40 + y * 0.01, -3 + x * 0.01) for x in range(40) for y in range(40)]
    tiles = [(-1000, 4010), (-200, 4060), (-280, 4020), (17000, -8000)]
    got = spatial._nearest_to_tiles(
        spark.createDataFrame(tiles, "gx long, gy long"), spark.createDataFrame(cents, "zone_id string, lat double, lon double"), 0.01
    )
    near = {(r.gx, r.gy): {c.zone_id for c in r.near} for r in got.collect()}
    assert near.keys() == set(tiles)
    for (gx, gy), found in near.items():
        assert len(found) < len(cents) / 10
        for x, y in ((gx, gy), (gx + 1, gy), (gx + 0.3, gy + 1)):
            assert min(cents, key=lambda c: haversine_py(y * 0.01, x * 0.01, c[1], c[2]))[0] in found
