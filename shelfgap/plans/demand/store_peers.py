"""Cluster stores into peer groups by their weekday sales profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.numbers import sum_if
from shelfgap.functions.stock import has_net_sales
from shelfgap.operators.cascade.panel import filter_valid_dates
from shelfgap.operators.clustering import k_means
from shelfgap.operators.joins import join_back
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import stage


def compute_weekday_shares(daily_df: DataFrame) -> DataFrame:
    """Compute each store's ``shares`` of units sold per weekday, from Monday to Sunday."""
    # Aggregate by the raw date string first so that fewer dates need parsing.
    units = F.sum("sls_ut_qn").alias("units")
    store_days_df = (
        daily_df.filter(has_net_sales()).groupBy("store_num", "post_date").agg(units)
    )
    shares = (
        sum_if(F.weekday("post_date") == day, "units") / F.sum("units")
        for day in range(7)
    )
    return (
        filter_valid_dates(store_days_df)
        .groupBy("store_num")
        .agg(F.array(*shares).alias("shares"))
    )


def cluster_stores(shares_df: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each store's cluster, labelled by its lowest store number, and distance to the centroid."""
    clustered_df = k_means(
        stage(shares_df.withColumnRenamed("shares", "point"), "stores"), n_clusters
    )
    labels_df = clustered_df.groupBy("centre").agg(F.min("store_num").alias("cluster"))
    labelled_df = join_back(clustered_df, labels_df, ["centre"])
    return labelled_df.selectExpr("store_num", "point AS shares", "cluster", "distance")


def store_weekday_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into four clusters by their weekday sales profile."""
    return cluster_stores(compute_weekday_shares(Dataset(spark, data_dir).daily_stock))
