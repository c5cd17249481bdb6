"""Column expressions shared by all operators."""

from touchcredit.functions.columns import (
    elapsed_micros,
    CONVERSION_LABEL,
    CLICK_LABEL,
    DIRECT_CHANNEL,
    UNKNOWN_CHANNEL,
    START_STATE,
    CONVERSION_STATE,
    NULL_STATE,
    standard_channel,
    lower_source_column,
    standard_campaign,
    money_value,
    is_conversion,
    whole_minutes,
)

__all__ = [
    "CONVERSION_LABEL",
    "CLICK_LABEL",
    "DIRECT_CHANNEL",
    "UNKNOWN_CHANNEL",
    "START_STATE",
    "CONVERSION_STATE",
    "NULL_STATE",
    "standard_channel",
    "lower_source_column",
    "standard_campaign",
    "money_value",
    "is_conversion",
    "elapsed_micros",
    "whole_minutes",
]
