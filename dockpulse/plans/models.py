"""Model jobs: usage clusters, availability forecast and empty-station risk; fleet in use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import clusters, forecast
from dockpulse.operators import station_stats as ss
from dockpulse.operators import stations as st
from dockpulse.plans.readings import shared_readings, valid_readings
from dockpulse.session import new_run_dir
from dockpulse.sources import tables

UTC = dt.timezone.utc
PROFILE_START = dt.datetime(2026, 6, 1, 7, 30, tzinfo=UTC)
PROFILE_MINUTES = 15
CUTOFF = dt.datetime(2026, 6, 1, 7, 40, tzinfo=UTC)


def station_usage_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    profiles = clusters.fill_profiles(valid_readings(spark, folder), PROFILE_START, PROFILE_MINUTES)
    return clusters.kmeans_fixed_start(profiles, k)


def availability_forecast(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    path = model_path or f"{new_run_dir(spark, 'forecast-model')}/model"
    return forecast.forecast_available_bikes(valid_readings(spark, folder), CUTOFF, path)


def empty_station_risk_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    path = model_path or f"{new_run_dir(spark, 'empty-risk-model')}/model"
    return forecast.empty_risk(valid_readings(spark, folder), CUTOFF, path)


def bikes_in_use_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return ss.bikes_in_use_estimate(shared_readings(spark, folder), st.load_station_dimension(tables.info_snapshots(spark, folder)))
