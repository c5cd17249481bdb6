"""The dashboard's data: refit and compare models on a chosen selection.

The prepared mart is persisted once; every selection of channels and dates
filters it, rebuilds the journeys of what is left (so neighbours of removed
rows join up), refits the Markov model and compares it with last click.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from touchcredit.operators import heuristics, markov, reports
from touchcredit.operators.journeys import (
    DEFAULT_END,
    DEFAULT_REPORT_CHANNELS,
    DEFAULT_START,
    filter_channels,
    filter_dates,
)
from touchcredit.operators.ordering import DEFAULT_SPLIT, HotUserSplit, sequence_touches

REPORT_COLUMNS = ["channel", "markov_value", "last_click_value", "lift", "status"]


class ChannelReport:
    """Markov against last click, with lift and status, for any selection."""

    def __init__(self, mart_input: DataFrame, split: HotUserSplit = DEFAULT_SPLIT):
        self.mart = mart_input.persist(StorageLevel.MEMORY_AND_DISK)
        self.split = split

    def compare(
        self,
        channels: Iterable[str] | None = DEFAULT_REPORT_CHANNELS,
        start: dt.datetime = DEFAULT_START,
        end: dt.datetime = DEFAULT_END,
        method: str = markov.ACYCLIC,
    ) -> DataFrame:
        """Refit and compare on a selection; ``channels=None`` takes every channel."""
        chosen = self.mart if channels is None else filter_channels(self.mart, channels)
        rows = filter_dates(chosen, start, end)
        sequenced = sequence_touches(rows, split=self.split)
        fit = markov.fit_sequenced(sequenced, rows)
        comparison = reports.markov_vs_last_click(
            fit.attribution(method), heuristics.last_click_values(rows)
        )
        return reports.channel_status(reports.channel_lift(comparison)).select(*REPORT_COLUMNS)

    def close(self) -> None:
        self.mart.unpersist()
