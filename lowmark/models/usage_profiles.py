"""Cluster devices by black and colour toner usage, to plan service per cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowmark.catalog import Catalog
from lowmark.functions.levels import points_used
from lowmark.operators.daily_levels import level_steps
from lowmark.sources.workspace import materialize

# The goods types of black toner, and of cyan, magenta and yellow toner.
BLACK_TONER = ("黑",)
COLOUR_TONERS = ("藍", "紅", "黃")


def toner_rates(snapshots: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each device's ``black_rate`` and ``colour_rate``, in points per day per cartridge."""
    toner_types = (*BLACK_TONER, *COLOUR_TONERS)
    toner_supplies = {
        column: goods_type
        for column, goods_type in catalog.supplies.items()
        if goods_type in toner_types
    }
    steps = level_steps(
        snapshots, Catalog(toner_supplies) if toner_supplies else catalog
    )

    def usage_rate(goods_types: tuple[str, ...]) -> Column:
        matches_type = F.col("goods_type").isin(*goods_types)
        days = F.sum(F.when(matches_type, F.datediff("report_date", "previous_date")))
        return F.coalesce(F.sum(F.when(matches_type, points_used())) / days, F.lit(0.0))

    return (
        steps.filter(
            F.col("goods_type").isin(*toner_types) & F.col("previous_level").isNotNull()
        )
        .groupBy("serial_number")
        .agg(
            usage_rate(BLACK_TONER).alias("black_rate"),
            usage_rate(COLOUR_TONERS).alias("colour_rate"),
        )
    )


def cluster_device_usage(
    snapshots: DataFrame, catalog: Catalog, num_clusters: int = 4
) -> DataFrame:
    """Return the toner rates with a ``cluster`` assigned by k-means on the log-transformed rates.

    On raw rates, a few high-volume outliers such as print rooms would form their own clusters.
    """
    rates = materialize(toner_rates(snapshots, catalog), "toner-rates")
    if rates.isEmpty():
        return rates.withColumn("cluster", F.lit(0))
    features = array_to_vector(F.array(F.log1p("black_rate"), F.log1p("colour_rate")))
    features_df = rates.withColumn("features", features)
    model = KMeans(
        k=num_clusters, seed=1, maxIter=100, tol=1e-3, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
