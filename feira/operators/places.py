"""Positions of zip prefixes, and what the distance between seller and customer does to a delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.numeric import mean, ratio
from feira.functions.parse import col_of, strip_ws
from feira.operators.clean import delivered, distinct_orders

EARTH_RADIUS_KM = 6371

COORDINATE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def zip_prefix(c: Column | str) -> Column:
    """A zip prefix without surrounding white space, filled up with leading zeros to five characters."""
    bare = strip_ws(c)
    return F.when(F.length(bare) < 5, F.lpad(bare, 5, "0")).otherwise(bare)


def coordinate(c: Column | str, limit: int) -> Column:
    """Degrees from plain decimal text within [-limit, limit]; anything else gives NULL."""
    text = col_of(c)
    degrees = F.when(text.rlike(COORDINATE_PATTERN), text.try_cast("double"))
    return F.when(degrees.between(-limit, limit), degrees)


def zip_locations(geolocation_raw: DataFrame) -> DataFrame:
    """One position per zip prefix: the medians of its distinct points' latitudes and longitudes.

    Medians keep a few stray points from moving the position. A prefix without a valid
    point stays, with 0 points and no position.
    """
    lat, lng = coordinate("geolocation_lat", 90), coordinate("geolocation_lng", 180)
    point = F.when(lat.isNotNull() & lng.isNotNull(), F.struct(lat.alias("lat"), lng.alias("lng")))
    points = geolocation_raw.select(zip_prefix("geolocation_zip_code_prefix").alias("zip"), point.alias("point"))
    points = points.select("zip", "point.lat", "point.lng").distinct()
    return points.groupBy("zip").agg(
        F.median("lat").alias("lat"), F.median("lng").alias("lng"), F.count("lat").alias("points")
    )


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance between two positions in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def delivery_by_distance(
    fact: DataFrame,
    orders_raw: DataFrame,
    customers_raw: DataFrame,
    sellers_raw: DataFrame,
    geolocation_raw: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Freight, delivery days and late share of delivered lines per band of distance from seller to customer.

    Lines for which a position is missing form the band NULL.
    """
    places = zip_locations(geolocation_raw)
    at = lambda prefix: places.select(
        F.col("zip").alias(f"{prefix}_zip"), F.col("lat").alias(f"{prefix}_lat"), F.col("lng").alias(f"{prefix}_lng")
    )
    homes = customers_raw.dropDuplicates(["customer_id"]).select(
        "customer_id", zip_prefix("customer_zip_code_prefix").alias("home_zip")
    ).join(at("home"), "home_zip")
    homes = distinct_orders(orders_raw).select("order_id", "customer_id").join(homes, "customer_id").select(
        "order_id", "home_lat", "home_lng"
    )
    shops = sellers_raw.dropDuplicates(["seller_id"]).select(
        "seller_id", zip_prefix("seller_zip_code_prefix").alias("shop_zip")
    ).join(at("shop"), "shop_zip").select("seller_id", "shop_lat", "shop_lng")
    lines = delivered(fact).filter("delivery_days IS NOT NULL").join(homes, "order_id", "left").join(shops, "seller_id", "left")
    distance = distance_km(F.col("shop_lat"), F.col("shop_lng"), F.col("home_lat"), F.col("home_lng"))
    return lines.groupBy((F.floor(distance / band_km) * band_km).cast("int").alias("from_km")).agg(
        F.count(F.lit(1)).alias("lines"),
        mean("freight_value", 2).alias("avg_freight"),
        mean("delivery_days", 1).alias("avg_delivery_days"),
        ratio(F.count_if(F.col("is_late") == 1), F.count(F.lit(1)), 2, scale=100).alias("late_pct"),
    )
