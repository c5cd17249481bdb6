"""Ready-made jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding ``touchpoints.parquet``, ``ad_spend.parquet``,
``journey_lines.parquet`` and ``campaign_catalog.parquet``. Jobs that store a
layer write it under the session's shared checkpoint folder (see
``touchcredit.plans.store``) and return the stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import activity, campaigns, cleaning, cohorts, confidence, credit_ledger, heuristics, journeys
from touchcredit.operators import markov, profit, reports, sessions, side_by_side, spend
from touchcredit.operators.journeys import DEFAULT_END, DEFAULT_REPORT_CHANNELS, DEFAULT_START
from touchcredit.plans import incremental
from touchcredit.plans.channel_report import ChannelReport
from touchcredit.plans.layers import build_layers, mart_journeys, publish_layers as publish, stored_mart
from touchcredit.plans.store import LayerStore, new_version
from touchcredit.sources import csv as csv_source
from touchcredit.streaming import journeys_stream, touch_stream
from touchcredit.sources.tables import (
    read_ad_spend,
    read_campaign_catalog,
    read_journey_lines,
    read_touchpoints,
)

# --------------------------------------------------------------------------
# Cleaning, validation, staging
# --------------------------------------------------------------------------


def dedupe_touchpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedupe_touchpoints(read_touchpoints(spark, tables_dir))


def validate_touchpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store valid touches, the quarantine and a copies report; return the valid ones."""
    store = LayerStore(spark, tables_dir)
    result = cleaning.validate_touchpoints(read_touchpoints(spark, tables_dir))
    store.write(result.quarantine, "touchpoints_quarantine")
    store.write(result.report, "touchpoints_validation_report")
    return store.write(result.valid, "touchpoints_valid")


def clean_touchpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_touchpoints(read_touchpoints(spark, tables_dir))


def stage_touchpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = LayerStore(spark, tables_dir)
    return store.write(
        cleaning.stage_touchpoints(read_touchpoints(spark, tables_dir)), "stg_user_journeys"
    )


def clean_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_ad_spend(read_ad_spend(spark, tables_dir))


def stage_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = LayerStore(spark, tables_dir)
    return store.write(cleaning.stage_ad_spend(read_ad_spend(spark, tables_dir)), "stg_ad_spend")


def validate_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = LayerStore(spark, tables_dir)
    result = cleaning.validate_ad_spend(read_ad_spend(spark, tables_dir))
    store.write(result.quarantine, "ad_spend_quarantine")
    return store.write(result.valid, "ad_spend_valid")


def read_touchpoints_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse partner CSV export lines; store parsed touches and the quarantine."""
    store = LayerStore(spark, tables_dir)
    parsed = csv_source.parse_touch_lines(read_journey_lines(spark, tables_dir))
    store.write(parsed.quarantine, "journey_lines_quarantine")
    return store.write(parsed.touches, "journey_lines_parsed")


def write_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the touch log as CSV and read it back under the fixed schema."""
    store = LayerStore(spark, tables_dir)
    path = f"{store.layer_dir('touchpoints_csv')}/v={new_version()}"
    csv_source.write_touchpoints_csv(read_touchpoints(spark, tables_dir), path)
    return csv_source.read_touchpoints_csv_files(spark, path)


def read_ad_spend_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the spend lines as CSV and load them back under the fixed schema."""
    store = LayerStore(spark, tables_dir)
    path = f"{store.layer_dir('ad_spend_csv')}/v={new_version()}"
    csv_source.write_ad_spend_csv(read_ad_spend(spark, tables_dir), path)
    return csv_source.read_ad_spend_csv_files(spark, path)


def publish_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, tables_dir)


# --------------------------------------------------------------------------
# Sessions and the mart
# --------------------------------------------------------------------------


def touch_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.touch_gaps(read_touchpoints(spark, tables_dir))


def session_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_starts(read_touchpoints(spark, tables_dir))


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.sessionize(read_touchpoints(spark, tables_dir))


def build_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_layers(spark, tables_dir, ["int_user_sessions"])["int_user_sessions"]


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_summary(read_touchpoints(spark, tables_dir))


def session_channel_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_channel_paths(read_touchpoints(spark, tables_dir))


def converting_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.converting_users(read_touchpoints(spark, tables_dir))


def converter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.converter_history(read_touchpoints(spark, tables_dir))


def build_attribution_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_layers(spark, tables_dir, ["fct_attributed_conversions"])[
        "fct_attributed_conversions"
    ]


def scan_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mart, read whole and cached for repeated analysis.

    It is built first if the touch log has changed since. ``unpersist`` the result when done.
    """
    return stored_mart(spark, tables_dir).cache()


def ordered_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.ordered_journeys(read_touchpoints(spark, tables_dir))


# --------------------------------------------------------------------------
# Model input and journeys
# --------------------------------------------------------------------------


def _mart_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.prepare_model_input(read_touchpoints(spark, tables_dir))


def prepare_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_input(spark, tables_dir)


def conversion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.conversion_events(journeys.all_model_input(read_touchpoints(spark, tables_dir)))


def filter_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.filter_channels(_mart_input(spark, tables_dir))


def filter_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.filter_dates(_mart_input(spark, tables_dir))


def valued_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.valued_journeys(read_touchpoints(spark, tables_dir))


def distinct_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.distinct_channels(_mart_input(spark, tables_dir))


def user_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.user_paths(read_touchpoints(spark, tables_dir))


def user_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.user_outcomes(journeys.all_model_input(read_touchpoints(spark, tables_dir)))


def paths_with_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.paths_with_outcome(read_touchpoints(spark, tables_dir))


def shared_path_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.shared_path_outcome(journeys.all_user_paths(read_touchpoints(spark, tables_dir)))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.total_revenue(journeys.all_model_input(read_touchpoints(spark, tables_dir)))


def path_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.path_frequency(journeys.all_user_paths(read_touchpoints(spark, tables_dir)))


def top_conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.top_conversion_paths(journeys.all_user_paths(read_touchpoints(spark, tables_dir)))


def conversion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.conversion_lag(read_touchpoints(spark, tables_dir))


# --------------------------------------------------------------------------
# Rule-based attribution
# --------------------------------------------------------------------------


def _mart_sequenced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.mart_journeys(read_touchpoints(spark, tables_dir))


def last_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heuristics.last_click_attribution(
        journeys.all_model_input(read_touchpoints(spark, tables_dir))
    )


def last_non_direct_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heuristics.last_non_direct_attribution(_mart_sequenced(spark, tables_dir))


def position_touch_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heuristics.position_touch_credit(_mart_sequenced(spark, tables_dir))


def position_based_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heuristics.position_based_attribution(_mart_sequenced(spark, tables_dir))


def position_vs_last_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position-based against last click, computed from the stored mart."""
    journeys_read = mart_journeys(spark, tables_dir)
    return reports.position_vs_last_click(
        heuristics.last_click_attribution(journeys_read),
        heuristics.position_based_attribution(journeys_read),
    )


def attribution_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attribution_share(side_by_side.rule_values(_mart_sequenced(spark, tables_dir)))


def position_comparison_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = side_by_side.rule_values(_mart_sequenced(spark, tables_dir))
    columns = {side_by_side.LAST_CLICK: "last_click_value", side_by_side.POSITION_BASED: "multi_touch_value"}
    return reports.position_comparison_long(side_by_side.by_channel(values, columns))


# --------------------------------------------------------------------------
# Markov attribution
# --------------------------------------------------------------------------


def _mart_fit(spark: SparkSession, tables_dir: str) -> markov.MarkovFit:
    """Fit on the mart; revenue read from all touches (every conversion is a converter's)."""
    touchpoints = read_touchpoints(spark, tables_dir)
    return markov.fit_sequenced(
        journeys.mart_journeys(touchpoints), journeys.all_model_input(touchpoints)
    )


def journey_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markov.named(markov.journey_steps(_mart_sequenced(spark, tables_dir)))


def transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markov.named(markov.transition_counts(markov.journey_steps(_mart_sequenced(spark, tables_dir))))


def transition_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markov.named(_mart_fit(spark, tables_dir).edges.select("src", "dst", "n", "p"))


def removal_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_fit(spark, tables_dir).scenarios().select("removed", "src", "dst", "p")


def conversion_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_fit(spark, tables_dir).probabilities(markov.ACYCLIC)


def removal_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_fit(spark, tables_dir).effects(markov.ACYCLIC)


def markov_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_fit(spark, tables_dir).attribution(markov.ACYCLIC)


def removal_effects_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_fit(spark, tables_dir).effects(markov.EXACT)


def markov_attribution_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mart_fit(spark, tables_dir).attribution(markov.EXACT)


def _all_users_fit(spark: SparkSession, tables_dir: str) -> markov.MarkovFit:
    touchpoints = read_touchpoints(spark, tables_dir)
    return markov.fit_sequenced(
        journeys.sequenced_journeys(touchpoints), journeys.all_model_input(touchpoints)
    )


def state_conversion_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markov.state_conversion_probability(_all_users_fit(spark, tables_dir).edges)


def markov_attribution_shared_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    touchpoints = read_touchpoints(spark, tables_dir)
    fit = markov.fit_shared_path(
        journeys.sequenced_journeys(touchpoints),
        journeys.all_model_input(touchpoints),
    )
    return fit.attribution(markov.ACYCLIC)


def markov_attribution_exact_shared_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Markov attribution under the shared-path outcome rule.

    Set beside ``markov_attribution_shared_path`` (same graph, loops
    discarded), it separates the effect of the outcome rule from that of loop
    handling.
    """
    touchpoints = read_touchpoints(spark, tables_dir)
    fit = markov.fit_shared_path(
        journeys.sequenced_journeys(touchpoints),
        journeys.all_model_input(touchpoints),
    )
    return fit.attribution(markov.EXACT)


def markov_attribution_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _all_users_fit(spark, tables_dir).attribution(markov.EXACT)


# --------------------------------------------------------------------------
# Comparisons and reports
# --------------------------------------------------------------------------


def _markov_comparison(sequenced: DataFrame, rows: DataFrame) -> DataFrame:
    """Markov (acyclic) against last click; ``rows`` are the touches before ordering."""
    fit = markov.fit_sequenced(sequenced, rows)
    return reports.markov_vs_last_click(
        fit.attribution(markov.ACYCLIC), heuristics.last_click_values(rows)
    )


def markov_vs_last_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markov against last click, computed from the stored mart."""
    journeys_read = mart_journeys(spark, tables_dir)
    return _markov_comparison(journeys_read, journeys_read)


def _comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    touchpoints = read_touchpoints(spark, tables_dir)
    return _markov_comparison(
        journeys.mart_journeys(touchpoints), journeys.all_model_input(touchpoints)
    )


def channel_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_lift(_comparison(spark, tables_dir))


def channel_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    lifted = reports.channel_status(reports.channel_lift(_comparison(spark, tables_dir)))
    return lifted.select("channel", "lift", "status")


def comparison_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.comparison_long(_comparison(spark, tables_dir))


def formatted_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.formatted_breakdown(reports.channel_lift(_comparison(spark, tables_dir)))


def attribution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attribution_summary(_comparison(spark, tables_dir))


def channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's table for its default selection of channels and dates."""
    report = ChannelReport(_mart_input(spark, tables_dir))
    return report.compare(DEFAULT_REPORT_CHANNELS, DEFAULT_START, DEFAULT_END)


def model_comparison_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = {
        side_by_side.LAST_CLICK: "last_click_value",
        side_by_side.LAST_NON_DIRECT: "last_non_direct_value",
        side_by_side.POSITION_BASED: "position_based_value",
        markov.ACYCLIC: "markov_value",
        markov.EXACT: "markov_exact_value",
    }
    return side_by_side.by_channel(side_by_side.all_values(_mart_sequenced(spark, tables_dir)), columns)


def return_on_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    spend_per_channel = spend.spend_by_channel(read_ad_spend(spark, tables_dir))
    return reports.return_on_ad_spend(spend_per_channel, _comparison(spark, tables_dir))


def campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.campaign_attribution(
        read_touchpoints(spark, tables_dir), read_ad_spend(spark, tables_dir)
    )


def markov_credit_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the credit of every touch that led to a conversion, and return it."""
    store = LayerStore(spark, tables_dir)
    # Read back from files, the few effects have a known size and are joined without a shuffle.
    effects = store.write(_mart_fit(spark, tables_dir).effects(markov.EXACT), "channel_effects")
    return store.write(credit_ledger.credit_ledger(read_touchpoints(spark, tables_dir), effects), "markov_credit_ledger")


def attribution_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confidence.attribution_confidence(_mart_sequenced(spark, tables_dir))


def customer_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profit.customer_profit(read_touchpoints(spark, tables_dir), read_ad_spend(spark, tables_dir))


def acquisition_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    touches = journeys.all_model_input(read_touchpoints(spark, tables_dir))
    return cohorts.acquisition_payback(touches, read_ad_spend(spark, tables_dir))


# --------------------------------------------------------------------------
# Spend and volume reports
# --------------------------------------------------------------------------


def daily_spend_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.daily_spend_by_platform(read_ad_spend(spark, tables_dir))


def campaign_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.campaign_spend_summary(
        read_ad_spend(spark, tables_dir), read_campaign_catalog(spark, tables_dir)
    )


def _distinct_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedupe_touchpoints(read_touchpoints(spark, tables_dir), ["event_id", "campaign"])


def campaign_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.campaign_spelling_variants(
        _distinct_touches(spark, tables_dir),
        read_ad_spend(spark, tables_dir),
        read_campaign_catalog(spark, tables_dir),
    )


def unknown_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.unknown_campaigns(
        _distinct_touches(spark, tables_dir),
        read_ad_spend(spark, tables_dir),
        read_campaign_catalog(spark, tables_dir),
    )


def channel_touch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.channel_touch_stats(journeys.all_model_input(read_touchpoints(spark, tables_dir)))


def daily_channel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_channel_activity(
        journeys.all_model_input(read_touchpoints(spark, tables_dir))
    )


def approx_channel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_channel_reach(read_touchpoints(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    touches = cleaning.modelled_touches(read_touchpoints(spark, tables_dir))
    return activity.approx_order_value_quantiles(activity.conversion_model_input(touches))


# --------------------------------------------------------------------------
# Incremental and streaming
# --------------------------------------------------------------------------


def _state(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The state folder of a stateful job; the next run over the same tables goes on from it."""
    return f"{LayerStore(spark, tables_dir).layer_dir(name)}/state"


def daily_incremental_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the touch log day by day into stored sessions and mart; return the mart."""
    state = _state(spark, tables_dir, "incremental_mart")
    refresh = incremental.daily_incremental_mart(spark, read_touchpoints(spark, tables_dir), state)
    return refresh.current_mart()


def _touch_source(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/touchpoints.parquet"


def stream_ingest_touchpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = _state(spark, tables_dir, "stream_ingest")
    return touch_stream.ingest_touchpoints(spark, _touch_source(tables_dir), state).valid()


def stream_sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = _state(spark, tables_dir, "stream_sessions")
    refresh = journeys_stream.refresh_from_stream(
        spark, _touch_source(tables_dir), state, incremental.SESSIONS
    )
    return refresh.current_sessions().select(
        "event_id", "user_id", "session_seq", "session_id"
    )


def stream_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = _state(spark, tables_dir, "stream_edges")
    refresh = journeys_stream.refresh_from_stream(
        spark, _touch_source(tables_dir), state, incremental.EDGES
    )
    return refresh.current_edges()


def stream_last_click_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return touch_stream.running_totals(
        spark,
        _touch_source(tables_dir),
        _state(spark, tables_dir, "stream_last_click"),
        touch_stream.last_click_revenue,
        ["day", "channel"],
        {"conversions": F.sum, "revenue": F.sum},
    )


def stream_late_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return touch_stream.running_totals(
        spark,
        _touch_source(tables_dir),
        _state(spark, tables_dir, "stream_late_touches"),
        touch_stream.late_touch_counts,
        ["received_day"],
        {"touches": F.sum, "late_touches": F.sum, "max_delay_minutes": F.max},
    )
