"""Approximate, clustering, model and forecast plans over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import approx, clustering, forecast, model
from tripyard.operators.versions import current_trips
from tripyard.sources.tables import read_trips
from tripyard.workspace import new_work_dir


def approx_distinct_pickup_points_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_pickup_points_daily(read_trips(spark, data_dir))


def approx_duration_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles_by_hour(read_trips(spark, data_dir))


def approx_top_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_pickup_locations(read_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_trips(read_trips(spark, data_dir))


def approx_speed_percentiles_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_speed_percentiles_by_vendor(read_trips(spark, data_dir))


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.pickup_hotspot_clusters(read_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips before June train the model (stored under a fresh folder); June is predicted."""
    path = f"{new_work_dir(spark, 'duration-model')}/model"
    return model.trip_duration_model(current_trips(read_trips(spark, data_dir)), path)


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.hourly_demand_forecast(current_trips(read_trips(spark, data_dir)))
