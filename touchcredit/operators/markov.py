"""Markov-chain attribution by removal effect.

Each journey becomes steps ``(start) -> c1 -> ... -> cn -> (conversion)`` (or
``(null)`` when the user never converted). Step counts give first-order
transition probabilities. A channel's removal effect is the relative drop in
the probability of reaching ``(conversion)`` from ``(start)`` once every edge
into or out of the channel is cut (nothing is renormalized). Revenue is
shared in proportion to the effects.

Two ways to score a graph:

* ``"acyclic"`` is the classic loop-discarding computation: a depth-first search from
  ``(start)`` that takes each state's edges in order of first occurrence
  (smallest ``(user_id, step)``) and drops every edge back onto the current
  route; the probability is the sum over the remaining routes. It depends on
  user numbering and can give negative credit.
* ``"exact"`` solves the absorbing chain ``(I - Q) x = r``, loops included.
  It is independent of numbering, and every effect lies in [0, 1].

Everything event-sized (steps, counts) is Spark aggregation. Only the fitted
graph, one row per edge, reaches Python: each ``applyInPandas`` group is a copy of the
graph on which one task scores a share of the removals.

In the graph, a channel spelled like a journey state, such as '(null)', carries a prefix
that tells it apart (``channel_state``). Results show channels by their own names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions import CONVERSION_STATE, NULL_STATE, START_STATE
from touchcredit.operators import graph_scoring
from touchcredit.operators.graph_scoring import acyclic_removals, channel_states, exact_removals, state_probabilities
from touchcredit.operators.ordering import DEFAULT_SPLIT, HotUserSplit, sequence_touches

# Ship the scorers with each task instead of importing this package on executors.
cloudpickle.register_pickle_by_value(graph_scoring)

SPECIAL_STATES = (START_STATE, CONVERSION_STATE, NULL_STATE)
ACYCLIC = "acyclic"
EXACT = "exact"

# Removals that one task scores on its copy of the graph.
REMOVALS_PER_TASK = {ACYCLIC: 64, EXACT: 256}

_CHANNEL = "channel:"


def channel_state(channel: Column | str) -> Column:
    """The graph's state for a channel: its name, told apart from the journey states."""
    name = F.col(channel) if isinstance(channel, str) else channel
    taken = name.isin(*SPECIAL_STATES) | name.startswith(_CHANNEL)
    return F.when(taken, F.concat(F.lit(_CHANNEL), name)).otherwise(name)


def state_name(state: str) -> Column:
    """What a state is called in results: the channel's own name."""
    name = F.substring(F.col(state), F.lit(len(_CHANNEL) + 1), F.lit(2**31 - 1))
    return F.when(F.startswith(F.col(state), F.lit(_CHANNEL)), name).otherwise(F.col(state))


def named(states: DataFrame) -> DataFrame:
    """Steps, edges or scenarios with states shown by name."""
    return states.withColumns({c: state_name(c) for c in ("src", "dst") if c in states.columns})


# --------------------------------------------------------------------------
# Steps, counts, probabilities
# --------------------------------------------------------------------------


def journey_steps(sequenced: DataFrame) -> DataFrame:
    """(user_id, step, src, dst): n touches give n + 1 steps numbered 0..n.

    ``sequenced`` is the output of ``sequence_touches`` (needs ``seq``,
    ``user_touches``, ``previous_channel``, ``user_converted``, ``channel``).
    Each touch yields the step into it; the user's last touch also yields the
    final step to '(conversion)' or '(null)'.
    """
    return sequenced.select("user_id", F.inline(touch_steps()))


def touch_steps() -> F.Column:
    """The steps of one sequenced touch as an array of (step, src, dst)."""
    seq = F.col("seq")
    into = F.struct(
        (seq - 1).cast("bigint").alias("step"),
        F.coalesce(channel_state("previous_channel"), F.lit(START_STATE)).alias("src"),
        channel_state("channel").alias("dst"),
    )
    final = F.when(
        seq == F.col("user_touches"),
        F.struct(
            seq.cast("bigint").alias("step"),
            channel_state("channel").alias("src"),
            F.when(F.col("user_converted"), F.lit(CONVERSION_STATE))
            .otherwise(F.lit(NULL_STATE))
            .alias("dst"),
        ),
    )
    return F.filter(F.array(into, final), lambda s: s.isNotNull())


# (user_id, step) packed into one DECIMAL(38,0), user_id * 10^18 + step, so the
# smallest occurrence is a plain numeric min and the edge count stays a hash
# aggregate (a min over a struct would force a sort of every step row).
_STEP_SCALE = 10**18


def occurrence_key(user_id: str = "user_id", step: str = "step") -> F.Column:
    scale = F.lit(_STEP_SCALE).cast("decimal(38,0)")
    return F.col(user_id).cast("decimal(38,0)") * scale + F.col(step).cast("decimal(38,0)")


def _unpack_occurrence(key: str) -> list[F.Column]:
    scale = F.lit(_STEP_SCALE).cast("decimal(38,0)")
    user = F.floor(F.col(key) / scale).cast("decimal(38,0)")
    return [
        user.cast("bigint").alias("first_user_id"),
        (F.col(key) - user * scale).cast("bigint").alias("first_step"),
    ]


def transition_counts(steps: DataFrame) -> DataFrame:
    """(src, dst, n, first_user_id, first_step) per distinct edge.

    ``first_*`` is the edge's smallest ``(user_id, step)`` occurrence, the
    order in which the loop-discarding search takes a state's edges.
    """
    return (
        steps.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"), F.min(occurrence_key()).alias("_first"))
        .select("src", "dst", "n", *_unpack_occurrence("_first"))
    )


def transition_probabilities(counts: DataFrame) -> DataFrame:
    """Add ``p`` = n / (sum of n over edges leaving the same src)."""
    return counts.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("src")))


def materialize(df: DataFrame) -> DataFrame:
    """Keep a reused result: checkpoint it to reliable storage (cutting its
    lineage) if the session names a checkpoint folder, else cache it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    # Writing the checkpoint runs a second job over the input; persisting first
    # lets it read the rows just computed instead of recomputing the last stage.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def fit_edges(steps: DataFrame) -> DataFrame:
    """The fitted graph: one row per edge with n, p and first occurrence.

    Materialized once, since every scenario and report below reads it.
    """
    return materialize(transition_probabilities(transition_counts(steps)))


# --------------------------------------------------------------------------
# Removal scenarios and their conversion probabilities
# --------------------------------------------------------------------------


def removal_scenarios(edges: DataFrame) -> DataFrame:
    """(removed, src, dst, p, first_user_id, first_step) for every scenario.

    Scenarios are ``removed`` NULL (the base graph) and one per channel. In a
    scenario, edges touching the removed channel get ``p = 0``; others keep
    their probability. Rows = (channels + 1) * edges.

    The channel list is a scalar subquery; each edge is repeated once per scenario.
    Scoring does not need this table, see ``conversion_probability``.
    """
    names = edges.where(~F.col("src").isin(*SPECIAL_STATES)).agg(
        F.sort_array(F.collect_set("src"))
    ).scalar()
    scenarios = F.concat(F.array(F.lit(None).cast("string")), names)
    cut = (F.col("src") == F.col("removed")) | (F.col("dst") == F.col("removed"))
    cuts = edges.select(F.explode(scenarios).alias("removed"), "*").select(
        "removed",
        "src",
        "dst",
        F.when(F.coalesce(cut, F.lit(False)), F.lit(0.0)).otherwise(F.col("p")).alias("p"),
        "first_user_id",
        "first_step",
    )
    return named(cuts).withColumn("removed", state_name("removed"))


def conversion_probability(edges: DataFrame, method: str = ACYCLIC, graph: str | None = None) -> DataFrame:
    """(removed, probability) per scenario; ``removed`` is NULL for the base.

    ``edges`` may hold several graphs, told apart by the column ``graph``, which is then
    kept. A task gets one graph's edges and scores its share of the removals, so the tables
    here never grow with channels times edges, but by one copy of a graph per task.
    """
    removals = {ACYCLIC: acyclic_removals, EXACT: exact_removals}[method]
    whole = 1 if method == ACYCLIC else graph_scoring.MATRIX_STATES // REMOVALS_PER_TASK[EXACT]
    channels = edges.where(~F.col("src").isin(*SPECIAL_STATES)).select("src").distinct().agg(F.count("*").alias("n"))
    tasks = F.ceil(channels.scalar() / F.lit(REMOVALS_PER_TASK[method]))
    tasks = F.when(tasks <= whole, F.lit(1)).otherwise(tasks).cast("int")

    def score(key: tuple, copy: pd.DataFrame) -> pd.DataFrame:
        number, share, shares = key
        scenarios = [None, *channel_states(copy)][share::shares]
        return pd.DataFrame({"graph": number, "removed": scenarios, "probability": removals(copy, scenarios)})

    number = F.lit(0) if graph is None else F.col(graph)
    copies = edges.select(
        number.cast("long").alias("graph"), "src", "dst", "p",
        *([c for c in ("first_user_id", "first_step") if method == ACYCLIC]),
        tasks.alias("shares"), F.explode(F.sequence(F.lit(0), tasks - 1)).alias("share"),
    )
    scored = copies.groupBy("graph", "share", "shares").applyInPandas(score, "graph long, removed string, probability double")
    kept = [] if graph is None else [F.col("graph").alias(graph)]
    return scored.select(*kept, state_name("removed").alias("removed"), "probability")


def state_conversion_probability(edges: DataFrame) -> DataFrame:
    """(state, probability): exact chance of converting from each src state."""
    base = edges.select(F.lit(0).alias("_graph"), "src", "dst", "p")
    return base.groupBy("_graph").applyInPandas(
        state_probabilities, schema="state string, probability double"
    ).withColumn("state", state_name("state"))


# --------------------------------------------------------------------------
# Effects and attribution
# --------------------------------------------------------------------------


def removal_effects(probabilities: DataFrame) -> DataFrame:
    """(channel, effect): 1 - P(without channel) / P(base); 0 when P(base) is 0."""
    base = probabilities.where(F.col("removed").isNull()).agg(F.max("probability")).scalar()
    effect = F.when(base > 0, F.lit(1.0) - F.col("probability") / base).otherwise(F.lit(0.0))
    return probabilities.where(F.col("removed").isNotNull()).select(
        F.col("removed").alias("channel"), effect.alias("effect")
    )


def attribute_revenue(effects: DataFrame, revenue: DataFrame) -> DataFrame:
    """(channel, markov_value): effect / sum(effects) * revenue, or 0 for all
    when the effects do not sum to a positive number."""
    total_effect = effects.agg(F.sum("effect")).scalar()
    total_revenue = revenue.agg(F.first("revenue")).scalar()
    value = F.when(
        total_effect > 0, F.col("effect") / total_effect * total_revenue
    ).otherwise(F.lit(0.0))
    return effects.select("channel", value.alias("markov_value"))


def revenue_of(model_input: DataFrame) -> DataFrame:
    """One row: total conversion value of the rows the model is fitted on.

    The conversion filter comes first, so the optimizer pushes it below any
    de-duplication and only conversion rows are shuffled.
    """
    return (
        model_input.where(F.col("conversion"))
        .agg(F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("revenue"))
    )


@dataclass
class MarkovFit:
    """A fitted journey graph and the revenue it distributes.

    Scenario probabilities are computed once per method and kept, since the
    effects and the attribution both read them.
    """

    edges: DataFrame
    revenue: DataFrame
    _scored: dict = field(default_factory=dict)

    def scenarios(self) -> DataFrame:
        return removal_scenarios(self.edges)

    def probabilities(self, method: str = ACYCLIC) -> DataFrame:
        if method not in self._scored:
            self._scored[method] = materialize(conversion_probability(self.edges, method))
        return self._scored[method]

    def effects(self, method: str = ACYCLIC) -> DataFrame:
        return removal_effects(self.probabilities(method))

    def attribution(self, method: str = ACYCLIC) -> DataFrame:
        return attribute_revenue(self.effects(method), self.revenue)


def fit_sequenced(sequenced: DataFrame, rows: DataFrame | None = None) -> MarkovFit:
    """Fit on journeys already annotated by ``sequence_touches``.

    ``rows`` are the same touches before ordering (any frame with
    ``conversion`` and ``conversion_value``); when given, the revenue total is
    read from them, which spares a second pass through the ordering windows.
    """
    revenue = revenue_of(rows if rows is not None else sequenced)
    return MarkovFit(edges=fit_edges(journey_steps(sequenced)), revenue=revenue)


def fit_model_input(model_input: DataFrame, split: HotUserSplit = DEFAULT_SPLIT) -> MarkovFit:
    """Fit on model-input rows (event_id, user_id, event_time, channel,
    conversion, conversion_value), ordering them first."""
    return fit_sequenced(sequence_touches(model_input, split=split), model_input)


def fit_counts(counts: DataFrame, revenue: DataFrame) -> MarkovFit:
    """Fit on step counts: (src, dst, n) and ``_first``, the packed first occurrence."""
    edges = counts.select("src", "dst", "n", *_unpack_occurrence("_first"))
    return MarkovFit(edges=materialize(transition_probabilities(edges)), revenue=revenue)


def shared_path_counts(sequenced: DataFrame) -> DataFrame:
    """Step counts where each user's final step takes the outcome of the lowest-id
    user with an identical path (the shared-path outcome rule).

    Paths are told apart by two 64-bit fingerprints of their (position, channel) pairs,
    so no path is ever gathered. A group of equal paths contributes ``users`` copies of
    ``last channel -> shared outcome``, first seen at its lowest user id.
    """
    inner = journey_steps(sequenced.withColumn("user_touches", F.lit(-1).cast("bigint")))
    prints = [
        F.bit_xor(F.xxhash64(F.lit(salt), "seq", "channel")).alias(f"_print{salt}") for salt in (1, 2)
    ]
    paths = sequenced.groupBy("user_id").agg(
        *prints,
        F.max("seq").alias("step"),
        F.max(F.when(F.col("seq") == F.col("user_touches"), channel_state("channel"))).alias("src"),
        F.bool_or("user_converted").alias("converted"),
    )
    finals = paths.groupBy("_print1", "_print2", "step", "src").agg(
        F.count(F.lit(1)).alias("users"),
        F.min_by("converted", "user_id").alias("converted"),
        F.min("user_id").alias("user_id"),
    )
    outcome = F.when(F.col("converted"), F.lit(CONVERSION_STATE)).otherwise(F.lit(NULL_STATE))
    steps = inner.withColumn("users", F.lit(1).cast("bigint")).unionByName(
        finals.select("user_id", "step", "src", outcome.alias("dst"), "users")
    )
    return steps.groupBy("src", "dst").agg(F.sum("users").alias("n"), F.min(occurrence_key()).alias("_first"))


def fit_shared_path(sequenced: DataFrame, rows: DataFrame) -> MarkovFit:
    """Fit over all users with the shared-path outcome rule.

    ``rows`` are the model-input rows the revenue total is read from.
    """
    return fit_counts(shared_path_counts(sequenced), revenue_of(rows))
