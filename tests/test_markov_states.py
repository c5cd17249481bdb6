"""Channels spelled like journey states, and graphs of many states."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from journeys_builder import touchpoints_df
from touchcredit.operators import graph_scoring, journeys, markov

# Made up: every journey state's name is also the name of a channel.
SPELLED = {"(start)": "one", "(conversion)": "two", "(null)": "three", "channel:(null)": "four"}
JOURNEYS = [
    "a > (null) > (start)($50)", "(null)", "(conversion) > a($30)", "(start) > (start) > (conversion)($20)",
    "channel:(null) > (null) > a($5)", "b > (conversion)", "a > b > a($7)", "(conversion) > channel:(null)",
]


def fit(spark, log_journeys, shared=False):
    log = touchpoints_df(spark, log_journeys)
    rows = journeys.all_model_input(log)
    return (markov.fit_shared_path if shared else markov.fit_sequenced)(journeys.sequenced_journeys(log), rows)


def renamed(text):
    for spelled, plain in sorted(SPELLED.items(), key=lambda item: -len(item[0])):
        text = text.replace(spelled, plain)
    return text


@pytest.mark.parametrize("shared", [False, True])
@pytest.mark.parametrize("method", [markov.ACYCLIC, markov.EXACT])
def test_channels_named_like_states_keep_their_credit(spark, method, shared):
    spelled, plain = fit(spark, JOURNEYS, shared), fit(spark, [renamed(j) for j in JOURNEYS], shared)
    got = {SPELLED.get(r.channel, r.channel): r.markov_value for r in spelled.attribution(method).collect()}
    assert got == pytest.approx({r.channel: r.markov_value for r in plain.attribution(method).collect()})
    assert len(got) == 6
    scenarios = spelled.scenarios().groupBy("removed").count().collect()
    assert {r.removed for r in scenarios} == {None, "a", "b", *SPELLED}


def made_up_graph(states, edges_each=3, seed=2):
    rng = np.random.default_rng(seed)
    src = np.repeat(np.arange(states), edges_each)
    inner = pd.DataFrame({"src": src, "dst": rng.integers(0, states, len(src)), "n": rng.integers(1, 9, len(src))}).astype({"src": str, "dst": str})
    rest = [
        pd.DataFrame({"src": graph_scoring.START_STATE, "dst": np.arange(states).astype(str), "n": 1}),
        pd.DataFrame({"src": np.arange(states).astype(str), "dst": graph_scoring.CONVERSION_STATE, "n": rng.integers(0, 9, states)}),
        pd.DataFrame({"src": np.arange(states).astype(str), "dst": graph_scoring.NULL_STATE, "n": rng.integers(1, 9, states)}),
    ]
    edges = pd.concat([inner, *rest]).groupby(["src", "dst"], as_index=False)["n"].sum()
    return edges.assign(p=edges["n"] / edges.groupby("src")["n"].transform("sum"))


def chance_without(edges, removed):
    """The conversion chance by solving the equations of what is left of the graph."""
    left = edges[(edges["src"] != removed) & (edges["dst"] != removed)]
    states = sorted(set(left["src"]))
    q = left.pivot_table(index="src", columns="dst", values="p", fill_value=0.0).reindex(index=states)
    inner = q.reindex(columns=states, fill_value=0.0).to_numpy()
    return np.linalg.solve(np.eye(len(states)) - inner, q[graph_scoring.CONVERSION_STATE])[states.index(graph_scoring.START_STATE)]


@pytest.mark.parametrize("matrix_states", [0, 1000])
def test_exact_removals_solve_the_equations(matrix_states):
    edges = made_up_graph(40)
    scenarios = [None, *graph_scoring.channel_states(edges)]
    got = graph_scoring.exact_removals(edges, scenarios, matrix_states)
    assert got == pytest.approx([chance_without(edges, c) for c in scenarios], abs=1e-12)


def test_twenty_thousand_states_need_no_matrix():
    edges = made_up_graph(20_000)
    chances = graph_scoring.state_probabilities(edges).set_index("state")["probability"]
    expected = edges.assign(to=edges["dst"].map(chances).fillna(edges["dst"] == graph_scoring.CONVERSION_STATE).astype(float))
    step = (expected["p"] * expected["to"]).groupby(expected["src"]).sum()
    assert np.abs(step - chances[step.index]).max() < 1e-12
    base, without = graph_scoring.exact_removals(edges, [None, "17"])
    assert base == pytest.approx(chances[graph_scoring.START_STATE], abs=1e-12) and without < base


def test_many_channels_are_scored_in_several_tasks(spark, monkeypatch):
    edges = fit(spark, JOURNEYS).edges
    together = {r.removed: r.probability for m in (markov.ACYCLIC,) for r in markov.conversion_probability(edges, m).collect()}
    monkeypatch.setattr(markov, "REMOVALS_PER_TASK", {markov.ACYCLIC: 2, markov.EXACT: 2})
    apart = {r.removed: r.probability for r in markov.conversion_probability(edges, markov.ACYCLIC).collect()}
    assert apart == together and len(apart) == 7
