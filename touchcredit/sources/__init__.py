"""Readers and writers for the raw tables."""

from touchcredit.sources.tables import read_table, read_touchpoints, read_ad_spend

__all__ = ["read_table", "read_touchpoints", "read_ad_spend"]
