"""District geometry: reading, matching to zones, centroids, adjacency and spatial joins.

Geometry is GeoJSON (``[lon, lat]``). A district is an array of polygons, each an array of
rings (outer first), each an array of ``struct<lon, lat>`` vertices. Polygon tests run as
native higher-order functions (``aggregate``, ``exists``) over the vertex arrays, so the
spatial joins stay in the JVM. Point lookups go through a grid: polygons are cut along its
cells, and a point only tests the edges that matter in its own cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridegrid.config import DEFAULT_CONFIG, GameConfig
from stridegrid.functions.geo import EARTH_RADIUS_M, haversine_m
from stridegrid.functions.text import blank_to_null, non_empty, slug
from stridegrid.schemas import POLYGONS
from stridegrid.session import stored

CELL_DEG = 0.01


def _to_vertex(pos: Column) -> Column:
    return F.struct(pos.getItem(0).alias("lon"), pos.getItem(1).alias("lat"))


def _valid_ring(ring: Column) -> Column:
    return (F.size(ring) > 0) & F.forall(ring, lambda p: (F.size(p) >= 2) & p.getItem(0).isNotNull() & p.getItem(1).isNotNull())


def read_zone_geometry(features: DataFrame) -> DataFrame:
    """One multipolygon per district key (``slug`` of the name), from the usable feature
    with the largest ``feature_id``."""
    gtype = F.col("geometry.type")
    text = F.col("geometry.coordinates")
    poly = F.from_json(text, "array<array<array<double>>>")
    multi = F.from_json(text, "array<array<array<array<double>>>>")
    raw = F.when(gtype == "Polygon", F.array(poly)).when(gtype == "MultiPolygon", multi)
    rows = features.select(
        "feature_id", F.col("properties.name").alias("name"), raw.alias("_raw")
    ).where(
        non_empty(F.col("name")) & F.col("_raw").isNotNull() & (F.size("_raw") > 0)
        & F.forall("_raw", lambda p: p.isNotNull() & (F.size(p) > 0) & F.forall(p, lambda r: r.isNotNull() & _valid_ring(r)))
    )
    polygons = F.transform("_raw", lambda p: F.transform(p, lambda r: F.transform(r, _to_vertex)))
    keyed = rows.select(slug(F.col("name")).alias("zone_key"), "feature_id", "name", polygons.cast(POLYGONS).alias("polygons"))
    best = keyed.groupBy("zone_key").agg(F.max_by(F.struct("feature_id", "name", "polygons"), F.col("feature_id")).alias("b"))
    return best.select("zone_key", "b.feature_id", "b.name", "b.polygons")


def match_zone_geometry(geom: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach a zone id to each district key: by slug of the zone name, else by id equal to
    the key; the smallest id among several candidates. Adds ``matched_by_name``."""
    by_name = (
        zones.select(slug(F.col("name")).alias("zone_key"), F.col("id"))
        .where(F.col("zone_key").isNotNull())
        .groupBy("zone_key").agg(F.min("id").alias("_by_name"))
    )
    by_id = zones.select(F.col("id").alias("zone_key"), F.col("id").alias("_by_id"))
    j = geom.join(by_name, "zone_key", "left").join(by_id, "zone_key", "left")
    zid = F.coalesce(F.col("_by_name"), F.col("_by_id"))
    matched = j.select("zone_key", "feature_id", "name", "polygons", zid.alias("zone_id"),
                       F.col("_by_name").isNotNull().alias("matched_by_name"))
    z = zones.select(F.col("id").alias("zone_id"), F.col("owner_clan_id").alias("_owner"), F.col("defense_level").alias("_d"))
    return matched.join(z, "zone_id", "left").select(
        "zone_key", "zone_id", blank_to_null(F.col("_owner")).alias("owner"),
        F.coalesce(F.col("_d"), F.lit(0)).cast("bigint").alias("armies"),
        "feature_id", "name", "polygons", "matched_by_name",
    )


def zone_geometry(matched: DataFrame) -> DataFrame:
    """``(zone_id, polygons)``, one per zone: the name match wins, then the smaller key."""
    rows = matched.where(F.col("zone_id").isNotNull())
    pick = F.struct((~F.col("matched_by_name")).alias("a"), F.col("zone_key").alias("b"))
    return rows.groupBy("zone_id").agg(F.min_by(F.col("polygons"), pick).alias("polygons"))


def outer_vertices(polygons: Column) -> Column:
    """All vertices of the outer rings of all polygons, in order."""
    return F.flatten(F.transform(polygons, lambda p: p.getItem(0)))


def zone_centroids(geo: DataFrame) -> DataFrame:
    """Plain mean of outer-ring vertices (closing vertex counted), per zone; no shuffle."""
    v = outer_vertices(F.col("polygons"))
    n = F.size(v)
    lat = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.getField("lat")) / n
    lon = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.getField("lon")) / n
    return geo.select("zone_id", lat.alias("lat"), lon.alias("lon"))


def zone_adjacency(geo: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    """Symmetric edges between zones sharing at least ``min_shared`` rounded outer vertices.

    Each zone's distinct vertices are joined on the vertex key (an inverted index); a vertex
    is shared by a handful of zones, so the self-join emits only real neighbour pairs.
    """
    d = cfg.vertex_decimals
    verts = geo.select(
        "zone_id",
        F.explode(F.array_distinct(F.transform(
            outer_vertices(F.col("polygons")),
            lambda x: F.struct(F.bround(x.getField("lon"), d).alias("lon"), F.bround(x.getField("lat"), d).alias("lat")),
        ))).alias("v"),
    )
    a = verts.select(F.col("zone_id"), F.col("v"))
    b = verts.select(F.col("zone_id").alias("neighbor_id"), F.col("v"))
    pairs = a.join(b, "v").where(F.col("zone_id") != F.col("neighbor_id"))
    return (
        pairs.groupBy("zone_id", "neighbor_id").agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= cfg.min_shared_vertices)
    )


def adjacency_stats(edges: DataFrame) -> DataFrame:
    deg = edges.groupBy("zone_id").agg(F.count("*").alias("degree"))
    return deg.agg(
        F.count("*").cast("bigint").alias("zones"),
        F.coalesce(F.round(F.avg("degree"), 2), F.lit(0.0)).alias("avg"),
        F.coalesce(F.min("degree"), F.lit(0)).cast("bigint").alias("min"),
        F.coalesce(F.max("degree"), F.lit(0)).cast("bigint").alias("max"),
    )


def neighbour_lists(edges: DataFrame) -> DataFrame:
    return edges.groupBy("zone_id").agg(F.sort_array(F.collect_set("neighbor_id")).alias("neighbors")).select(
        "zone_id", "neighbors", F.size("neighbors").cast("bigint").alias("degree")
    )


# ---------------------------------------------------------------------------------------
# Point in polygon.


PIECES_PER_POLYGON = 64
"""Grid cells per polygon, on average and at most about; they set how fine the grid is."""


def _ring_edges(ring: Column) -> Column:
    """Segments of a ring, closing segment included, as ``struct<ax, ay, bx, by>``."""
    after = F.concat(F.slice(ring, 2, F.size(ring)), F.array(ring.getItem(0)))
    return F.zip_with(ring, after, lambda a, b: F.struct(
        a.getField("lon").alias("ax"), a.getField("lat").alias("ay"), b.getField("lon").alias("bx"), b.getField("lat").alias("by")
    ))


def _ends(e: Column) -> tuple[Column, Column, Column, Column]:
    return e.getField("ax"), e.getField("ay"), e.getField("bx"), e.getField("by")


def _on_boundary(edges: Column, x: Column, y: Column) -> Column:
    def on(e):
        ax, ay, bx, by = _ends(e)
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        return (cross == 0) & (x >= F.least(ax, bx)) & (x <= F.greatest(ax, bx)) & (y >= F.least(ay, by)) & (y <= F.greatest(ay, by))

    return F.exists(edges, on)


def _encloses(edges: Column, x: Column, y: Column) -> Column:
    """Whether a ray to the east crosses the ring an odd number of times."""
    def crossed(odd, e):
        ax, ay, bx, by = _ends(e)
        hit = ((ay > y) != (by > y)) & (x < (bx - ax) * (y - ay) / (by - ay) + ax)
        return odd != F.coalesce(hit, F.lit(False))

    return F.aggregate(edges, F.lit(False), crossed)


def polygon_contains(rings: Column, x: Column, y: Column) -> Column:
    """Strictly inside the outer ring and not inside or on any hole; ``rings`` are arrays of edges."""
    outer = rings.getItem(0)
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    return _encloses(outer, x, y) & ~_on_boundary(outer, x, y) & ~F.exists(holes, lambda h: _encloses(h, x, y) | _on_boundary(h, x, y))


def _cell(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("bigint")


def polygon_cells(geo: DataFrame, cell: float | None = None) -> tuple[DataFrame, float]:
    """Polygons cut along a grid: ``(cx, cy, inside, pieces)`` per cell that a polygon touches, and the cell size.

    ``inside`` is the smallest id of the zones that fill the whole cell. ``pieces`` are the polygons with an
    edge in the cell, each with only those edges that can decide about a point there: the ones that
    pass the cell's latitudes and do not lie west of it. Without ``cell`` the grid fits the polygons' sizes.
    """
    polys = geo.select("zone_id", F.explode("polygons").alias("poly"))
    lons = F.transform(F.col("poly").getItem(0), lambda v: v.getField("lon"))
    lats = F.transform(F.col("poly").getItem(0), lambda v: v.getField("lat"))
    boxed = polys.select(
        "zone_id", F.transform("poly", _ring_edges).alias("rings"),
        F.array_min(lons).alias("minx"), F.array_max(lons).alias("maxx"),
        F.array_min(lats).alias("miny"), F.array_max(lats).alias("maxy"),
    )
    if cell is None:
        wide, high = F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny")
        area, girth = boxed.agg(F.avg(wide * high), F.avg(wide + high)).first()
        cell = max(math.sqrt((area or 0) * 2 / PIECES_PER_POLYGON), (girth or 0) * 2 / PIECES_PER_POLYGON) or CELL_DEG
    cells = boxed.select(
        "*", F.explode(F.sequence(_cell(F.col("minx"), cell), _cell(F.col("maxx"), cell))).alias("cx"),
    ).select("*", F.explode(F.sequence(_cell(F.col("miny"), cell), _cell(F.col("maxy"), cell))).alias("cy"))
    slack = cell * 1e-6  # a point may be dealt to the next cell by rounding
    west, south = F.col("cx") * cell - slack, F.col("cy") * cell - slack
    east, north = (F.col("cx") + 1) * cell + slack, (F.col("cy") + 1) * cell + slack

    def decides(e):
        ax, ay, bx, by = _ends(e)
        return (F.greatest(ay, by) >= south) & (F.least(ay, by) <= north) & (F.greatest(ax, bx) >= west)

    def touches(e):
        return decides(e) & (F.least(e.getField("ax"), e.getField("bx")) <= east)

    edge = F.exists("rings", lambda r: F.exists(r, touches))
    cut = F.transform("rings", lambda r: F.filter(r, decides))
    centre = polygon_contains(F.col("cut"), (F.col("cx") + 0.5) * cell, (F.col("cy") + 0.5) * cell)
    pieces = cells.select("zone_id", "cx", "cy", edge.alias("edge"), cut.alias("cut"))
    pieces = pieces.where(F.col("edge") | centre)
    return pieces.groupBy("cx", "cy").agg(
        F.min(F.when(~F.col("edge"), F.col("zone_id"))).alias("inside"),
        F.array_sort(F.collect_list(F.when(F.col("edge"), F.struct("zone_id", F.col("cut").alias("rings"))))).alias("pieces"),
    ), cell


def locate_points(points: DataFrame, geo: DataFrame, zones: DataFrame, cell: float | None = None) -> DataFrame:
    """Left join of points with ``latitude`` and ``longitude`` to the containing zone (smallest id
    when several contain it).

    Points meet the cut polygons of their grid cell (see ``polygon_cells``); only those in cells with an
    edge are tested against it. The grid is written first, so Spark knows its bytes and chooses the join by them.
    """
    cells, cell = polygon_cells(geo, cell)
    grid = stored(cells, "polygon-cells")
    p = points.withColumn("cx", _cell(F.col("longitude"), cell)).withColumn("cy", _cell(F.col("latitude"), cell))
    x, y = F.col("longitude"), F.col("latitude")
    hits = F.filter("pieces", lambda c: polygon_contains(c.getField("rings"), x, y))
    cut = F.when(F.size("pieces") > 0, F.try_element_at(hits, F.lit(1)).getField("zone_id"))
    located = p.join(grid, ["cx", "cy"], "left").select(*points.columns, F.least("inside", cut).alias("zone_id"))
    z = zones.select(F.col("id").alias("zone_id"), F.col("name").alias("zone_name"),
                     blank_to_null(F.col("owner_clan_id")).alias("owner"))
    return located.join(z, "zone_id", "left").select(*points.columns, "zone_id", "zone_name", "owner")


# ---------------------------------------------------------------------------------------
# Nearest centroid.


def _lower_bound_outside(lat: Column, lon: Column, x0: Column, x1: Column, y0: Column, y1: Column) -> Column:
    """A lower bound, in metres, on the great-circle distance from a point inside the box
    [x0, x1] x [y0, y1] (degrees) to any point outside it. Boxes end at the 180th meridian."""
    r = F.lit(EARTH_RADIUS_M)
    x0, x1 = F.greatest(x0, F.lit(-180.0)), F.least(x1, F.lit(180.0))
    dn = r * F.radians(y1 - lat)
    ds = r * F.radians(lat - y0)
    # Distance to a meridian dl degrees away is at least R asin(cos(phi_max) sin(dl)).
    phi = F.greatest(F.abs(y0), F.abs(y1))
    cosmax = F.cos(F.radians(F.least(phi, F.lit(90.0))))
    de = r * F.asin(F.least(F.lit(1.0), cosmax * F.sin(F.radians(F.least(x1 - lon, F.lit(90.0))))))
    dw = r * F.asin(F.least(F.lit(1.0), cosmax * F.sin(F.radians(F.least(lon - x0, F.lit(90.0))))))
    return F.least(dn, ds, de, dw)


def _turned(v: Column) -> Column:
    """An angle in degrees within [-180, 180): distances don't change, and far-off values stay on the grid."""
    return F.when(F.abs(v) <= 180, v).otherwise(F.pmod(v + 180, F.lit(360.0)) - 180)


def _nearest_to_tiles(tiles: DataFrame, centroids: DataFrame, size: float) -> DataFrame:
    """``(gx, gy, near)``: for each tile of a grid, every centroid that is the nearest to some point of it, and a few more.

    Centroids lie in nested squares, each known by its middle and the distance R from there to its farthest centroid.
    From the largest squares down, a tile keeps those that may hold a nearest centroid: d - R is no more than the least
    d + R, give or take the tile's own size. So a tile far from all centroids meets only the nearest edge of them.
    """
    span = tiles.agg(F.max(F.greatest(F.abs("gx"), F.abs("gy")))).first()[0] or 0
    far = centroids.agg(F.max(F.greatest(F.abs("lon"), F.abs("lat")))).first()[0]
    top = max(1, math.ceil(math.log(max(span, far / size) + 2, 4)))  # at most four squares
    slack = 2 * (EARTH_RADIUS_M * math.radians(size) * math.sqrt(0.5) + 1)
    mid_lat, mid_lon = (F.col("gy") + 0.5) * size, (F.col("gx") + 0.5) * size
    placed = centroids.select("*", _cell(F.col("lon"), size).alias("x"), _cell(F.col("lat"), size).alias("y"))

    def squares(level: int) -> DataFrame:
        up = lambda c, by: F.shiftright(c, 2 * by)
        keyed = placed.withColumns({"x": up("x", level), "y": up("y", level)})
        lat, lon = (F.col("y") + 0.5) * (size * 4**level), (F.col("x") + 0.5) * (size * 4**level)
        found = keyed.groupBy("x", "y").agg(F.max(haversine_m(lat, lon, F.col("lat"), F.col("lon"))).alias("radius"))
        return found.select("x", "y", lat.alias("lat"), lon.alias("lon"), "radius", up("x", 1).alias("in_x"), up("y", 1).alias("in_y"))

    def closest(met: DataFrame) -> DataFrame:
        away = met.withColumn("away", haversine_m(mid_lat, mid_lon, F.col("lat"), F.col("lon")))
        least = F.min(F.col("away") + F.col("radius")).over(Window.partitionBy("gx", "gy"))
        return away.withColumn("least", least).where(F.col("away") - F.col("radius") <= F.col("least") + slack)

    kept = closest(tiles.crossJoin(F.broadcast(squares(top)))).select("gx", "gy", "x", "y")
    for level in range(top - 1, -1, -1):
        inner = squares(level).withColumnsRenamed({"x": "_x", "y": "_y", "in_x": "x", "in_y": "y"})
        kept = closest(kept.join(inner, ["x", "y"])).select("gx", "gy", F.col("_x").alias("x"), F.col("_y").alias("y"))
    near = closest(kept.join(placed.withColumn("radius", F.lit(0.0)), ["x", "y"]))
    return near.groupBy("gx", "gy").agg(F.collect_list(F.struct("zone_id", "lat", "lon")).alias("near"))


def _cell_candidates(cells: DataFrame, centroids: DataFrame, cell: float) -> DataFrame:
    """``(cx, cy, cands)``: for each grid cell, every centroid that is the nearest to some point of it.

    With D the distance from the cell's middle to its nearest centroid and r from the middle to a corner,
    those centroids lie within D + 2r of the middle. A cell first meets the centroids under the 3 x 3 tiles around
    its own in a coarser grid with about one centroid a tile. Cells for which something outside that square may be as near
    lie apart from the centroids; they meet those that ``_nearest_to_tiles`` finds for their tile.
    """
    ext = centroids.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon"), F.count("*")).first()
    reach = 2 * (EARTH_RADIUS_M * math.radians(cell) * math.sqrt(0.5) + 1)
    size = max(4 * cell, math.sqrt((ext[1] - ext[0]) * (ext[3] - ext[2]) / ext[4]))
    mid_lat, mid_lon = (F.col("cy") + 0.5) * cell, (F.col("cx") + 0.5) * cell
    tiled = cells.select("cx", "cy", _cell(mid_lon, size).alias("gx"), _cell(mid_lat, size).alias("gy"))
    far = lambda c: haversine_m(mid_lat, mid_lon, c.getField("lat"), c.getField("lon"))
    limit = F.array_min(F.transform("near", far)) + reach
    # The limit goes through a lambda of its own; as a column it would be worked out again for each centroid.
    cands = F.transform(F.array(limit), lambda most: F.filter("near", lambda c: far(c) <= most)).getItem(0).alias("cands")

    around = lambda v: F.explode(F.sequence(_cell(v, size) - 1, _cell(v, size) + 1))
    listed = centroids.select("*", around(F.col("lon")).alias("gx")).select("*", around(F.col("lat")).alias("gy"))
    near = listed.groupBy("gx", "gy").agg(F.collect_list(F.struct("zone_id", "lat", "lon")).alias("near"))
    x0, x1 = (F.col("gx") - 1) * size, (F.col("gx") + 2) * size
    y0, y1 = (F.col("gy") - 1) * size, (F.col("gy") + 2) * size
    final = F.coalesce(limit < _lower_bound_outside(mid_lat, mid_lon, x0, x1, y0, y1), F.lit(False)).alias("final")
    judged = stored(tiled.join(near, ["gx", "gy"], "left").select("cx", "cy", "gx", "gy", final, cands), "cell-candidates")
    done, apart = judged.where("final").select("cx", "cy", "cands"), judged.where("not final").select("cx", "cy", "gx", "gy")
    if apart.isEmpty():
        return done
    edge = stored(_nearest_to_tiles(apart.select("gx", "gy").distinct(), centroids, size), "tile-candidates")
    return done.unionByName(apart.join(edge, ["gx", "gy"]).select("cx", "cy", cands))


def nearest_zone(points: DataFrame, centroids: DataFrame, cell: float = CELL_DEG / 4) -> DataFrame:
    """Exact nearest centroid (haversine, ties by zone id) for every point, no radius.

    Candidates are found once per grid cell that holds a point (see ``_cell_candidates``); every point is then
    joined once to the short list of its cell. Points without a position get no zone.
    """
    # Of zones with the same centroid, only the smallest id can be an answer.
    cents = stored(centroids.groupBy("lat", "lon").agg(F.min("zone_id").alias("zone_id")), "centroids")
    if cents.isEmpty():
        return points.select("seq", F.lit(None).cast("string").alias("zone_id"), F.lit(None).cast("double").alias("distance_m"))
    dealt = stored(points.select(
        "seq", "latitude", "longitude", _cell(_turned(F.col("longitude")), cell).alias("cx"), _cell(_turned(F.col("latitude")), cell).alias("cy")
    ), "points-by-cell")
    occupied = stored(dealt.where("cx is not null and cy is not null").select("cx", "cy").distinct(), "occupied-cells")
    lists = _cell_candidates(occupied, cents, cell)
    away = lambda c: F.struct(
        haversine_m(F.col("latitude"), F.col("longitude"), c.getField("lat"), c.getField("lon")).alias("d"), c.getField("zone_id").alias("zone_id")
    )
    best = dealt.join(lists, ["cx", "cy"], "left").select("seq", F.array_min(F.transform("cands", away)).alias("best"))
    return best.select("seq", "best.zone_id", F.col("best.d").alias("distance_m"))


# ---------------------------------------------------------------------------------------
# Owners' territory and starting seeds.


def territory_bounds(zones: DataFrame, geo: DataFrame) -> DataFrame:
    owned = zones.where(non_empty(F.col("owner_clan_id"))).select(F.col("id").alias("zone_id"), F.col("owner_clan_id").alias("owner"))
    ring = F.col("polygons").getItem(0).getItem(0)
    per_zone = owned.join(geo, "zone_id").select(
        "owner",
        F.array_min(F.transform(ring, lambda v: v.getField("lon"))).alias("a"),
        F.array_min(F.transform(ring, lambda v: v.getField("lat"))).alias("b"),
        F.array_max(F.transform(ring, lambda v: v.getField("lon"))).alias("c"),
        F.array_max(F.transform(ring, lambda v: v.getField("lat"))).alias("d"),
    )
    return per_zone.groupBy("owner").agg(
        F.count("*").alias("zones"), F.min("a").alias("min_lon"), F.min("b").alias("min_lat"),
        F.max("c").alias("max_lon"), F.max("d").alias("max_lat"),
    )


def seed_candidates(centroids: DataFrame) -> DataFrame:
    """Quartile pools by latitude and longitude rank, with each direction's extreme zone."""
    from stridegrid.operators.ranking import global_rank

    ranked = global_rank(global_rank(centroids, ["lat", "zone_id"], "lat_rank"), ["lon", "zone_id"], "lon_rank")
    n = centroids.agg(F.count("*").alias("n"))
    r = ranked.crossJoin(F.broadcast(n))  # one row
    q1 = F.floor(F.col("n") * 0.25)
    q3 = F.floor(F.col("n") * 0.75)
    last = F.col("n") - 1
    specs = [
        ("south", F.col("lat_rank") < q1, F.col("lat_rank") == 0),
        ("north", F.col("lat_rank") >= q3, F.col("lat_rank") == last),
        ("west", F.col("lon_rank") < q1, F.col("lon_rank") == 0),
        ("east", F.col("lon_rank") >= q3, F.col("lon_rank") == last),
    ]
    parts = [
        r.where(in_pool | extreme).select(F.lit(name).alias("direction"), "zone_id", extreme.alias("is_extreme"))
        for name, in_pool, extreme in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seed_neighbourhoods(candidates: DataFrame, centroids: DataFrame, k: int = 10) -> DataFrame:
    """For each of the (at most four) extreme seeds, the k nearest non-seed zones."""
    seeds = candidates.where("is_extreme").select(F.col("direction").alias("owner"), "zone_id")
    sc = seeds.join(centroids, "zone_id").select("owner", F.col("lat").alias("slat"), F.col("lon").alias("slon"))
    others = centroids.join(seeds.select("zone_id"), "zone_id", "left_anti")
    pairs = others.crossJoin(F.broadcast(sc))  # at most four seed rows
    dist = F.sqrt(F.pow(F.col("lat") - F.col("slat"), 2) + F.pow(F.col("lon") - F.col("slon"), 2))
    w = Window.partitionBy("owner").orderBy("distance", "zone_id")
    return (
        pairs.select("owner", "zone_id", dist.alias("distance"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("owner", "rank", "zone_id", "distance")
    )


def apply_assignments(zones: DataFrame, geo: DataFrame, candidates: DataFrame, hoods: DataFrame,
                      cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    seeds = candidates.where("is_extreme").groupBy("zone_id").agg(F.min("direction").alias("owner"))
    near = hoods.groupBy("zone_id").agg(F.min_by("owner", F.struct("distance", "owner")).alias("owner"))
    assigned = seeds.unionByName(near.join(seeds.select("zone_id"), "zone_id", "left_anti"))
    has_geo = geo.select(F.col("zone_id").alias("_gid"), F.lit(True).alias("_geo"))
    assigned = assigned.select(F.col("zone_id").alias("_aid"), "owner")
    j = zones.join(assigned, zones["id"] == F.col("_aid"), "left").join(has_geo, zones["id"] == F.col("_gid"), "left")
    is_assigned = F.col("owner").isNotNull()
    return j.select(
        zones["id"],
        F.when(is_assigned, F.col("owner")).alias("owner_clan_id"),
        F.when(is_assigned, F.lit(cfg.initial_armies_per_zone)).otherwise(F.lit(0)).cast("bigint").alias("defense_level"),
        F.when(is_assigned, F.lit(None).cast("string"))
        .when(F.col("_geo").isNotNull(), F.lit("unassigned"))
        .otherwise(F.lit("no_geometry")).alias("free_reason"),
    )


def zone_daily_activity(located_history: DataFrame) -> DataFrame:
    """Per (zone, day) activity of history rows already located in zones."""
    rows = located_history.where(F.col("zone_id").isNotNull())
    return rows.groupBy("zone_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("events"),
        F.count_distinct("player_id").alias("walkers"),
        F.sum("steps_delta").alias("steps"),
        F.sum("armies_earned").alias("armies"),
    )
