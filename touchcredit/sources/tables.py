"""Read the input tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of parts). The
fixed schema is applied on read, so a file written with ``timestamp`` instead
of ``timestamp_ntz`` or with extra columns still yields the expected columns,
and column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables get their fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_touchpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "touchpoints")


def read_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_spend")


def read_journey_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "journey_lines")


def read_campaign_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign_catalog")
