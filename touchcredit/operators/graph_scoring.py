"""Scoring of one journey graph, run inside Spark tasks.

Graphs are pandas frames of edges with ``src``, ``dst``, ``p`` and, for the acyclic rule,
``first_user_id`` and ``first_step``. The module is pickled by value, so
executors need nothing but pandas and NumPy installed.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd

# Special states of the journey graph (same values as touchcredit.functions).
START_STATE = "(start)"
CONVERSION_STATE = "(conversion)"
NULL_STATE = "(null)"
ENDS = (CONVERSION_STATE, NULL_STATE)

# Up to this many states, one matrix of all of them (72 MB) is the fastest way.
MATRIX_STATES = 3_000
# Numbers that one pass of the solver holds: edges times unknown vectors solved at a time.
PASS_NUMBERS = 2_000_000
_SMALLEST_CHANGE = 2e-15


def channel_states(edges: pd.DataFrame) -> list[str]:
    """The states that stand for channels, in a fixed order."""
    return sorted(set(edges["src"]) - {START_STATE, *ENDS})


def acyclic_probability(edges: pd.DataFrame) -> float:
    """Route-sum probability of reaching '(conversion)' with back edges dropped.

    Depth-first from '(start)' with an explicit stack. Each state's edges are
    taken in order of first occurrence; an edge onto a state on the current
    route counts 0, and a finished state's value is reused wherever it is
    reached again.
    """
    live = edges[edges["p"] > 0].sort_values(["first_user_id", "first_step"], kind="stable")
    out: dict[str, list[tuple[str, float]]] = defaultdict(list)
    for src, dst, p in zip(live["src"], live["dst"], live["p"]):
        out[src].append((dst, float(p)))

    done: dict[str, float] = {CONVERSION_STATE: 1.0, NULL_STATE: 0.0}
    on_route = {START_STATE}
    # Frame: [state, next edge index, running total, probability of the edge
    # currently being explored].
    stack: list[list] = [[START_STATE, 0, 0.0, 0.0]]
    while stack:
        frame = stack[-1]
        state, i = frame[0], frame[1]
        nexts = out.get(state, ())
        if i == len(nexts):
            stack.pop()
            on_route.discard(state)
            done[state] = frame[2]
            if stack:
                parent = stack[-1]
                parent[2] += parent[3] * frame[2]
            continue
        frame[1] = i + 1
        dst, p = nexts[i]
        if dst in on_route:
            continue
        if dst in done:
            frame[2] += p * done[dst]
            continue
        frame[3] = p
        on_route.add(dst)
        stack.append([dst, 0, 0.0, 0.0])
    return done[START_STATE]


def acyclic_removals(edges: pd.DataFrame, channels: list[str | None]) -> list[float]:
    """Loop-discarding probability without each channel; None removes nothing."""
    kept = (edges if c is None else edges[(edges["src"] != c) & (edges["dst"] != c)] for c in channels)
    return [acyclic_probability(e) for e in kept]


class Walk:
    """A walk through the graph, and the chance that it ever reaches chosen states.

    Steps from a state to itself change nothing about where a walk gets to, so they are
    left out and the others scaled up. Chances solve ``x = step(x)`` with the chosen state
    fixed at 1. Nothing larger than the edges, times the targets solved at once, is held.
    """

    def __init__(self, edges: pd.DataFrame):
        self.states = pd.Index(sorted({START_STATE, *ENDS, *edges["src"], *edges["dst"]}))
        src, dst = self.states.get_indexer(edges["src"]), self.states.get_indexer(edges["dst"])
        moves = src != dst
        n = len(self.states)
        # An edge without weight from every state to itself leaves no state without a row.
        src, dst = np.concatenate((src[moves], np.arange(n))), np.concatenate((dst[moves], np.arange(n)))
        p = np.concatenate((edges["p"].to_numpy(dtype=float)[moves], np.zeros(n)))
        order = np.argsort(src, kind="stable")
        self.dst, p = dst[order], p[order]
        self.begins = np.searchsorted(src[order], np.arange(n))
        leaving = np.add.reduceat(p, self.begins)
        self.p = p / np.repeat(np.where(leaving > 0, leaving, 1.0), np.diff(np.append(self.begins, len(p))))

    def step(self, x: np.ndarray) -> np.ndarray:
        """Expected value of ``x`` after one move from each state."""
        return np.add.reduceat(self.p[:, None] * x[self.dst], self.begins, axis=0)

    def reaching(self, targets: list[str]) -> np.ndarray:
        """Chance of ever reaching each target (columns) from each state (rows)."""
        at_once = max(1, PASS_NUMBERS // len(self.p))
        places = self.states.get_indexer(targets)
        parts = [self._solve(places[i : i + at_once]) for i in range(0, len(places), at_once)]
        return np.concatenate(parts, axis=1) if parts else np.empty((len(self.states), 0))

    def _solve(self, targets: np.ndarray) -> np.ndarray:
        fixed = (targets, np.arange(len(targets)))

        def walk_on(x: np.ndarray) -> np.ndarray:
            out = self.step(x)
            out[fixed] = 0.0
            return out

        arrived = np.zeros((len(self.states), len(targets)))
        arrived[fixed] = 1.0
        x = np.zeros_like(arrived)
        change, before = arrived, np.inf
        # Until rounding is all that is left: a correction for what one step still changes,
        # then that step. Steps alone would converge as well, only slower.
        while (size := np.abs(change).max()) > _SMALLEST_CHANGE and (size > 100 * _SMALLEST_CHANGE or size < before / 2):
            x = np.clip(x + _correction(walk_on, change), 0.0, 1.0)
            x = walk_on(x) + arrived
            change, before = walk_on(x) + arrived - x, size
        return x


def _correction(walk_on, missing: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Approximate ``x = walk_on(x) + missing`` by biconjugate gradients, each column for itself."""

    def dot(u: np.ndarray, v: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", u, v)

    def ratio(u: np.ndarray, v: np.ndarray) -> np.ndarray:
        return np.divide(u, v, out=np.zeros_like(u), where=np.abs(v) > 1e-200)

    best = x = np.zeros_like(missing)
    direction = rest = missing
    weight = dot(missing, missing)
    least = goal = np.abs(missing).max(axis=0)
    for _ in range(rounds):
        moved = direction - walk_on(direction)
        alpha = ratio(weight, dot(missing, moved))
        half = rest - alpha * moved
        turned = half - walk_on(half)
        omega = ratio(dot(turned, half), dot(turned, turned))
        x = x + alpha * direction + omega * half
        rest = half - omega * turned
        size = np.abs(rest).max(axis=0)
        best, least = np.where(size < least, x, best), np.fmin(size, least)
        if (least <= np.maximum(1e-12 * goal, _SMALLEST_CHANGE / 4)).all() or not np.isfinite(size).all():
            break
        before, weight = weight, dot(missing, rest)
        direction = rest + ratio(weight, before) * ratio(alpha, omega) * (direction - omega * moved)
    return best


def _reached_by_matrix(walk: Walk) -> np.ndarray:
    """Chance of reaching each state from '(start)': expected visits, over those once there."""
    n = len(walk.states)
    moves = np.zeros((n, n))
    np.add.at(moves, (np.repeat(np.arange(n), np.diff(np.append(walk.begins, len(walk.p)))), walk.dst), walk.p)
    visits = np.linalg.inv(np.eye(n) - moves)  # every journey ends, so no walk goes on for ever
    return visits[walk.states.get_loc(START_STATE)] / np.diag(visits)


def exact_removals(edges: pd.DataFrame, channels: list[str | None], matrix_states: int = MATRIX_STATES) -> list[float]:
    """Exact chance of converting without each channel, loops included; None removes nothing.

    A walk converts by way of a channel with the chance of ever reaching it times the
    channel's own chance of converting. Removing the channel takes exactly that away. Graphs
    of more than ``matrix_states`` states are solved channel by channel from their edges.
    """
    walk = Walk(edges)
    chance = pd.Series(walk.reaching([CONVERSION_STATE])[:, 0], walk.states)
    removed = [c for c in channels if c is not None]
    if len(walk.states) <= matrix_states:
        reached = _reached_by_matrix(walk)[walk.states.get_indexer(removed)]
    else:
        reached = walk.reaching(removed)[walk.states.get_loc(START_STATE)]
    through = dict(zip(removed, reached * chance[removed].to_numpy())) | {None: 0.0}
    return [float(chance[START_STATE] - through[c]) for c in channels]


def state_probabilities(edges: pd.DataFrame) -> pd.DataFrame:
    """Exact chance of converting from every state that is left again."""
    walk = Walk(edges)
    chance = pd.Series(walk.reaching([CONVERSION_STATE])[:, 0], walk.states)
    states = sorted(set(edges["src"]))
    return pd.DataFrame({"state": states, "probability": chance[states].to_numpy()})
