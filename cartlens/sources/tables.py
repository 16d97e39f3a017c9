"""Readers of the parsed Parquet tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartlens.schemas import ACTIVITY_COLUMNS

ACTIVITY = "cart_activity"
CUSTOMERS = "customer_master"
ACTIVITY_LANDING = "activity_landing"
CUSTOMER_LANDING = "customer_landing"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table of ``data_dir``; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed activity log, columns in published order."""
    return read_table(spark, data_dir, ACTIVITY).select(*ACTIVITY_COLUMNS)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMERS)


def activity_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACTIVITY_LANDING)


def customer_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_LANDING)
