"""Postal region centroids, customer and seller mappings, and distances between regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions import cells
from lanewise.functions.geo import haversine_km, region_of
from lanewise.runtime import with_columns_evaluated_once
from lanewise.sources.schemas import LINE_NUMBER


def first_point_per_prefix(geolocation: DataFrame) -> DataFrame:
    """Deduplicate to the first valid point per postal prefix, so that prefixes are weighted equally."""
    points = with_columns_evaluated_once(
        geolocation,
        prefix=cells.postal_prefix("geolocation_zip_code_prefix"),
        lat=cells.number("geolocation_lat"),
        lng=cells.number("geolocation_lng"),
    )
    return (
        points.filter("prefix IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL")
        .withColumn("state", cells.text("geolocation_state"))
        .groupBy("prefix")
        .agg(
            *(
                F.min_by(name, LINE_NUMBER).alias(name)
                for name in ("lat", "lng", "state")
            )
        )
        .withColumn("region_id", region_of(F.col("prefix")))
    )


def region_centres(geolocation: DataFrame) -> DataFrame:
    """Compute each region's centroid as the mean ``lat`` and ``lng`` of its prefixes."""
    points = first_point_per_prefix(geolocation)
    return points.groupBy("region_id").agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng")
    )


def region_nodes(geolocation: DataFrame) -> DataFrame:
    """Return each region's centroid, most frequent state (ties broken alphabetically) and prefix count."""
    by_state = (
        first_point_per_prefix(geolocation)
        .groupBy("region_id", "state")
        .agg(
            F.sum("lat").alias("lat"),
            F.sum("lng").alias("lng"),
            F.count("*").alias("n"),
        )
    )
    return by_state.groupBy("region_id").agg(
        F.expr("sum(lat) / sum(n) AS lat"),
        F.expr("sum(lng) / sum(n) AS lng"),
        F.expr(
            "min_by(state, struct(-n, state)) FILTER (WHERE state IS NOT NULL) AS state"
        ),
        F.expr("sum(n) AS n_prefixes"),
    )


def party_regions(
    addresses: DataFrame, party: str, region_col: str = "region_id"
) -> DataFrame:
    """Return the party id and region for each address row; ``party`` is ``customer`` or ``seller``."""
    with_region = with_columns_evaluated_once(
        addresses, **{region_col: region_of(F.col(f"{party}_zip_code_prefix"))}
    )
    return with_region.select(f"{party}_id", region_col)


def region_mapping(
    addresses: DataFrame, party: str, region_col: str = "region_id"
) -> DataFrame:
    """Return the distinct regions of each customer or seller, dropping null ids and invalid prefixes."""
    return party_regions(addresses, party, region_col).dropna().distinct()


def with_distance(
    df: DataFrame, centroids: DataFrame, origin_col: str, destination_col: str
) -> DataFrame:
    """Add ``distance_km`` between the origin and destination regions; null if either has no centroid.

    ``centroids`` is safe to broadcast because there are at most 100 two-digit regions.
    """
    joined = df
    for column in (origin_col, destination_col):
        lookup = centroids.selectExpr(
            f"region_id AS {column}", f"struct(lat, lng) AS {column}_centre"
        )
        joined = joined.join(F.broadcast(lookup), column, "left")
    distance = haversine_km(
        F.col(f"{origin_col}_centre"), F.col(f"{destination_col}_centre")
    )
    return joined.select(*df.columns, distance.alias("distance_km"))
