"""Sales of selling locations beside those of others nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.enrich import EARTH_RADIUS_MILES, haversine_distance
from tidemark.sources.tables import Tables


def nearby_pairs(places: DataFrame, key: str, miles: float) -> DataFrame:
    """Pairs of different places (``key``, ``other``) at most ``miles`` apart.

    Places are points on a sphere in space, cut into cubes as wide as the distance.  A
    neighbour lies in the same cube or one beside it, so cubes make an equal-key join,
    and neither the poles nor the date line need care.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cube = [F.floor(c * (EARTH_RADIUS_MILES / miles)) for c in point]
    here = places.select(F.col(key), "latitude", "longitude",
                         *[c.alias(n) for c, n in zip(cube, "xyz")])
    there = here.toDF("other", "other_latitude", "other_longitude", "x", "y", "z")
    for axis in "xyz":
        there = there.withColumn(axis, F.explode(F.array(*[F.col(axis) + i for i in (-1, 0, 1)])))
    apart = haversine_distance("latitude", "longitude", "other_latitude", "other_longitude")
    return (here.join(there, ["x", "y", "z"]).filter((F.col(key) != F.col("other")) & (apart <= miles))
            .select(key, "other"))


def nearby_location_sales(locations: DataFrame, coordinates: DataFrame, orders: DataFrame,
                          miles: float = 1) -> DataFrame:
    """Each location's sales, and the number and sales of the others within ``miles``.

    Copies of an order count once, NULL totals as 0.  A location without coordinates has
    NULL in both columns about its neighbours.
    """
    def money(total: F.Column) -> F.Column:
        return F.coalesce(total, F.lit(0)).cast("decimal(38,4)")

    totals = (orders.dropDuplicates(["order_id"])
              .groupBy(F.col("location_id").cast("bigint").alias("location_id"))
              .agg(F.sum("order_total").alias("total")))
    sales = locations.select("location_id").join(totals, "location_id", "left").select(
        "location_id", money(F.col("total")).alias("sales"))
    placed = locations.select("location_id").join(coordinates, "location_id").filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL "
        "AND NOT isnan(latitude) AND NOT isnan(longitude)")
    others = sales.toDF("other", "other_sales")
    near = nearby_pairs(placed, "location_id", miles).join(others, "other").groupBy(
        "location_id").agg(F.count("*").alias("n"), F.sum("other_sales").alias("s"))
    known = placed.select("location_id").join(near, "location_id", "left").select(
        "location_id", F.coalesce("n", F.lit(0)).alias("neighbours"),
        money(F.col("s")).alias("neighbour_sales"))
    return sales.join(known, "location_id", "left")


def run_nearby_location_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return nearby_location_sales(t.pos_location, t.location_coordinates, t.order_header)


NEARBY_LOCATION_SALES_SQL = """
WITH s AS (
  SELECT l.location_id, COALESCE(SUM(h.order_total), 0) AS sales
  FROM pos_location l LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM order_header) h
    ON CAST(h.location_id AS BIGINT) = l.location_id GROUP BY 1),
p AS (SELECT s.*, radians(latitude) AS lat, radians(longitude) AS lon
      FROM s JOIN location_coordinates USING (location_id)
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL
        AND NOT isnan(latitude) AND NOT isnan(longitude)),
n AS (SELECT a.location_id, COUNT(b.location_id) AS n, COALESCE(SUM(b.sales), 0) AS total
      FROM p a LEFT JOIN p b ON a.location_id <> b.location_id AND 2 * 3961 * asin(sqrt(
        pow(sin((a.lat - b.lat) / 2), 2)
        + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) <= 1
      GROUP BY 1)
SELECT s.location_id, s.sales, n.n, n.total FROM s LEFT JOIN n USING (location_id)"""
