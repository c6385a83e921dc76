"""The nearest other places of every place on a sphere, exactly.

Places are points in space on a unit sphere, where nearness has no seam at a
meridian and no poles. Space is cut into cubes on several levels, each with half the
side of the one before. A place looks for the finest cube around it that holds enough
places: no wanted neighbour can be further away than that cube's diagonal. The cubes
around it on the level above reach at least so far, so they hold all candidates. In a
town the search stays within a few streets, and from a remote island it spans an
ocean. Few places can need a wide search in one region, or they would have found each
other, so the number of candidates grows in proportion to the number of places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealsift.operators.lookup import look_up
from dealsift.session import ensure_checkpoint_dir

EARTH_RADIUS = 6_371_000.0
# One cube holds everything on level 0; the finest cubes are about 24 m wide.
LEVELS = 21
_SIDE = 4.0


def distance(a: str, b: str) -> Column:
    """Great-circle distance in metres between the points ``lat_a, lng_a`` and
    ``lat_b, lng_b``."""
    lat, lng = (F.radians(F.col(f"{c}_{b}") - F.col(f"{c}_{a}")) / 2 for c in ("lat", "lng"))
    h = F.pow(F.sin(lat), F.lit(2.0)) + F.cos(F.radians(f"lat_{a}")) * F.cos(F.radians(f"lat_{b}")) * F.pow(F.sin(lng), F.lit(2.0))
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(level: Column, *steps: Column) -> Column:
    """Number of the cube on a level that holds x, y, z, moved by some steps."""
    side = _SIDE / F.pow(F.lit(2.0), level)
    return F.xxhash64(level, *[F.floor((F.col(c) + 1) / side) + step for c, step in zip("xyz", steps)])


def nearest_places(places: DataFrame, k: int) -> DataFrame:
    """``places(place_id, lat, lng)`` -> ``place_id``, ``near_rank`` (from 1),
    ``near_place_id`` and ``distance_m`` of the ``k`` nearest other places, or of all
    if there are fewer. Equally distant ones come by id.

    Places without real coordinates are left out. Places at the same coordinates are
    0 m apart. An id may come only once."""
    ensure_checkpoint_dir(places.sparkSession)
    real = places.where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)).select(
        "place_id", F.col("lat").cast("double").alias("lat"),
        # One name for each point: the poles and the 180th meridian have several.
        F.when(F.abs("lat") == 90, 0.0).when(F.col("lng") == -180, 180.0).otherwise(F.col("lng").cast("double")).alias("lng"))
    # Enough ids of each point: no place needs more than k others of it.
    by_id = Window.partitionBy("lat", "lng").orderBy("place_id")
    lat, lng = F.radians("lat"), F.radians("lng")
    points = real.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1).groupBy("lat", "lng").agg(
        F.array_sort(F.collect_list("place_id")).alias("ids")).select(
        F.xxhash64("lat", "lng").alias("point"), "lat", "lng", "ids", (F.cos(lat) * F.cos(lng)).alias("x"),
        (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z")).checkpoint()

    zero = F.lit(0)
    leveled = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    inside = leveled.select("point", "level", "lat", "lng", "ids", _cell(F.col("level"), zero, zero, zero).alias("cell")).checkpoint()
    cells = inside.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("ids")).alias("held")).checkpoint()
    full = look_up(inside.select("point", "level", "cell"), cells.where(F.col("held") > k).select("cell"), "cell", sizes=cells)
    searched = points.join(full.groupBy("point").agg(F.max("level").alias("level")), "point", "left").withColumn(
        "level", F.greatest(F.coalesce("level", zero) - 1, zero))
    around = F.array(*[_cell(F.col("level"), *map(F.lit, (i, j, h))) for i in (-1, 0, 1) for j in (-1, 0, 1) for h in (-1, 0, 1)])
    queries = searched.select(F.col("point").alias("query"), F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"),
                              F.explode(around).alias("cell"))
    asked = queries.groupBy("cell").agg(F.collect_list(F.struct("query", "lat_a", "lng_a")).alias("q"))
    others = inside.select("cell", F.col("lat").alias("lat_b"), F.col("lng").alias("lng_b"), "ids")
    near = look_up(others, asked, "cell", sizes=cells).select(F.explode("q").alias("q"), "lat_b", "lng_b", "ids").select(
        "q.*", "lat_b", "lng_b", "ids")
    first = Window.partitionBy("query").orderBy("distance_m", "near_place_id")
    best = near.select("query", distance("a", "b").alias("distance_m"), F.explode("ids").alias("near_place_id")).withColumn(
        "_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct("distance_m", "near_place_id"))).alias("near"))
    own = F.filter("near", lambda x: x["near_place_id"] != F.col("place_id"))
    return real.withColumn("query", F.xxhash64("lat", "lng")).join(best, "query").select(
        "place_id", F.posexplode(F.slice(own, 1, k)).alias("at", "near")).select(
        "place_id", (F.col("at") + 1).alias("near_rank"), "near.near_place_id", "near.distance_m")
