"""Fraud metrics by location."""

from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    floor,
    get,
    inline,
    lit,
    struct,
)

from cardsift.functions.geo import is_known_position, distance_from_home_km
from cardsift.functions.measures import (
    bucket_index,
    fraud_count_aggs,
    fraud_rate,
    percent,
    total,
)

# Bin edges of the distance bands, in kilometres.
DISTANCE_EDGES = (10, 50, 200, 1000)


def by_distance(
    transactions: DataFrame, edges: Sequence[int] = DISTANCE_EDGES
) -> DataFrame:
    """Aggregate fraud by home-to-merchant distance band. Each band includes its lower edge."""
    band_labels = [f"{low}-{high}" for low, high in pairwise((0, *edges))] + [
        f"{edges[-1]}+"
    ]
    band = coalesce(
        get(lit(band_labels), bucket_index(col("km"), edges)), lit("unknown")
    )
    return (
        transactions.withColumn("km", distance_from_home_km())
        .groupBy(band.alias("distance_band"))
        .agg(*fraud_count_aggs(), avg("km").alias("mean_km"))
        .select("distance_band", "transactions", "total_fraud", fraud_rate(), "mean_km")
    )


def find_hotspots(transactions: DataFrame) -> DataFrame:
    """Aggregate fraud per one-degree grid cell of merchant location and per 3x3 neighbourhood.

    Each cell's counts are exploded to itself and its eight neighbours, which avoids a self-join.
    Neighbourhoods do not wrap at the poles or the date line.
    """
    lat = col("merch_lat")
    long = col("merch_long")
    cells_df = (
        transactions.filter(is_known_position(lat, long))
        .groupBy(
            floor(lat).cast("int").alias("lat"), floor(long).cast("int").alias("long")
        )
        .agg(*fraud_count_aggs())
    )
    neighbourhood = (
        struct(
            (col("lat") + d_lat).alias("cell_lat"),
            (col("long") + d_long).alias("cell_long"),
        )
        for d_lat, d_long in product((-1, 0, 1), repeat=2)
    )
    is_centre = (col("lat") == col("cell_lat")) & (col("long") == col("cell_long"))
    return (
        cells_df.select("*", inline(array(*neighbourhood)))
        .groupBy("cell_lat", "cell_long")
        .agg(
            total(col("transactions"), where=is_centre).alias("transactions"),
            total(col("total_fraud"), where=is_centre).alias("total_fraud"),
            F.sum("transactions").alias("area_transactions"),
            F.sum("total_fraud").alias("area_fraud"),
        )
        .filter(col("transactions") > 0)
        .withColumn("area_fraud_rate_pct", percent("area_fraud", "area_transactions"))
    )
