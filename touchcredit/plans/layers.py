"""The four named model layers and how they are built and published.

``stg_user_journeys``           distinct touches, standard spelling
``stg_ad_spend``                distinct spend lines with a campaign, standard spelling
``int_user_sessions``           every staged touch with its session id
``fct_attributed_conversions``  the sessions of every user who converted (the mart)

Each layer is computed from the one before it, so the touches are ordered once. The last two
also store what ordering found out about each touch, behind their public columns; attribution
models read it and order nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions import UNKNOWN_CHANNEL, is_conversion, money_value
from touchcredit.operators import cleaning, sessions
from touchcredit.operators.sessions import JOURNEY_COLUMNS, SESSION_LAYER_COLUMNS
from touchcredit.plans.store import LayerStore, fingerprint
from touchcredit.sources.tables import read_ad_spend, read_touchpoints, table_path

STAGED, SPEND, SESSIONS, MART = LAYER_NAMES = (
    "stg_user_journeys",
    "stg_ad_spend",
    "int_user_sessions",
    "fct_attributed_conversions",
)
# Part of a stored layer's source: raise it when layers are computed in another way.
_REVISION = 1


def _source(spark: SparkSession, tables_dir: str) -> str:
    return f"{_REVISION}-{fingerprint(spark, table_path(tables_dir, 'touchpoints'))}"


def _public(stored: DataFrame, name: str) -> DataFrame:
    """A stored layer without its journey columns, registered for SQL under its name."""
    out = stored.select(*SESSION_LAYER_COLUMNS) if name in (SESSIONS, MART) else stored
    out.createOrReplaceTempView(name)
    return out


def build_layers(
    spark: SparkSession, tables_dir: str, names: tuple[str, ...] | list[str] = LAYER_NAMES
) -> dict[str, DataFrame]:
    """Write the chosen layers as their newest stored version; return them read back."""
    store, source, built = LayerStore(spark, tables_dir), _source(spark, tables_dir), {}

    def keep(frame: DataFrame, name: str) -> DataFrame:
        """The layer as stored if it was asked for, else as it is computed."""
        if name not in names:
            return frame
        stored = store.write(frame, name, source=source)
        built[name] = _public(stored, name)
        return stored

    touchpoints = read_touchpoints(spark, tables_dir)
    if STAGED in names:
        staged = keep(cleaning.stage_touchpoints(touchpoints), STAGED)
    else:  # ordering drops copies on its own
        staged = cleaning.clean_touchpoints(touchpoints)
    if SPEND in names:
        keep(cleaning.stage_ad_spend(read_ad_spend(spark, tables_dir)), SPEND)
    if SESSIONS in names or MART in names:
        ordered = keep(sessions.ordered_sessions(staged), SESSIONS)
        keep(ordered.where(F.col("user_converted")), MART)
    return built


def publish_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all four layers, register them for SQL, report (layer, row_count)."""
    build_layers(spark, tables_dir)
    counts = [
        spark.sql(f"SELECT '{name}' AS layer, COUNT(*) AS row_count FROM {name}")
        for name in LAYER_NAMES
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def _current_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mart with its journey columns, built anew only if the touch log has changed."""
    store = LayerStore(spark, tables_dir)
    if not store.is_current(MART, _source(spark, tables_dir)):
        build_layers(spark, tables_dir, [MART])
    return store.read(MART)


def stored_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mart of a dataset, as the touch log is now."""
    return _public(_current_mart(spark, tables_dir), MART)


def mart_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mart as ordered journeys, ready for every attribution model."""
    mart = _current_mart(spark, tables_dir)
    _public(mart, MART)
    return mart.select(
        "event_id",
        "user_id",
        "event_time",
        F.coalesce(F.col("source"), F.lit(UNKNOWN_CHANNEL)).alias("channel"),
        is_conversion("interaction").alias("conversion"),
        money_value("conversion_value").alias("conversion_value"),
        *JOURNEY_COLUMNS,
    )
