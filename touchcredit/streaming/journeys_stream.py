"""Sessions and Markov edges kept current from the touch stream.

The new touches of each micro-batch are merged by ``UserHistoryRefresh``, so a
late touch that renumbers sessions or moves an edge is reflected at once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from touchcredit.plans.incremental import SESSIONS, UserHistoryRefresh
from touchcredit.streaming.touch_stream import ingest_touchpoints


def refresh_from_stream(
    spark: SparkSession,
    source: str,
    state_dir: str,
    columns: tuple[str, ...] = SESSIONS,
    max_files_per_trigger: int | None = None,
) -> UserHistoryRefresh:
    """Drain the stream into the stored history; resume from ``state_dir`` on restart."""
    refresh = UserHistoryRefresh(spark, f"{state_dir}/history", columns)

    def merge(new, batch_id):
        refresh.apply(new)

    ingest_touchpoints(spark, source, state_dir, merge, max_files_per_trigger)
    return refresh
