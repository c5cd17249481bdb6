"""Properties of the Markov model on generated journeys."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from journeys_builder import touchpoints_df
from touchcredit.operators import journeys, markov

CHANNELS = ["a", "b", "c", "direct"]

touch = st.tuples(st.sampled_from(CHANNELS), st.one_of(st.none(), st.integers(0, 300)))
journey = st.lists(touch, min_size=1, max_size=6).map(
    lambda ts: " > ".join(c if v is None else f"{c}(${v})" for c, v in ts)
)


def _has_cycle(edges):
    graph = {}
    for src, dst in edges:
        graph.setdefault(src, set()).add(dst)
    state = {}

    def visit(node):
        state[node] = 1
        for nxt in graph.get(node, ()):
            if state.get(nxt) == 1 or (nxt not in state and visit(nxt)):
                return True
        state[node] = 2
        return False

    return any(node not in state and visit(node) for node in list(graph))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(journey, min_size=1, max_size=6))
def test_markov_laws(spark, journeys_text):
    tp = touchpoints_df(spark, journeys_text)
    seq = journeys.sequenced_journeys(tp)
    fit = markov.fit_sequenced(seq, journeys.all_model_input(tp))
    edges = fit.edges.collect()

    sums = {}
    for e in edges:
        sums[e.src] = sums.get(e.src, 0.0) + e.p
    assert all(v == pytest.approx(1.0) for v in sums.values())

    touches = sum(len(j.split(">")) for j in journeys_text)
    assert sum(e.n for e in edges) == touches + len(journeys_text)

    revenue = fit.revenue.first().revenue
    for method in (markov.ACYCLIC, markov.EXACT):
        effects = {r.channel: r.effect for r in fit.effects(method).collect()}
        values = fit.attribution(method).agg(F.sum("markov_value")).first()[0] or 0.0
        if sum(effects.values()) > 0:
            assert values == pytest.approx(revenue, abs=1e-6)
        else:
            assert values == 0.0
        if method == markov.EXACT:
            assert all(-1e-9 <= v <= 1 + 1e-9 for v in effects.values())

    channel_edges = [
        (e.src, e.dst) for e in edges if e.dst not in ("(conversion)", "(null)")
    ]
    if not _has_cycle(channel_edges):
        acyclic = {r.removed: r.probability for r in fit.probabilities(markov.ACYCLIC).collect()}
        exact = {r.removed: r.probability for r in fit.probabilities(markov.EXACT).collect()}
        assert acyclic.keys() == exact.keys()
        for k in acyclic:
            assert acyclic[k] == pytest.approx(exact[k], abs=1e-9)
