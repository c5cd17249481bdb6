"""Secret detection: fixed patterns, widened by a small character network.

Patterns find assignments of passwords and tokens, access keys and long hexadecimal strings.
Every other long string that is not a plain word is a candidate. A convolutional network over
a candidate's characters and those around it decides whether it looks like the findings. Long
candidates are read in overlapping windows, and the most suspicious one counts. The network is
trained on a bounded sample of windows, labelled by whether a pattern covers their candidate;
its probabilities are calibrated and its threshold is set on held-out ones. Secrets that the
patterns miss count as clean in that sample, so the network finds them only as long as they
are rare there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_.@-])[A-Za-z0-9+/_.@-]{12,}")
_PLAIN_WORD = re.compile(r"[A-Za-z][a-z]{,22}[.-]*")

BEFORE, SHOWN, AFTER = 16, 24, 8
SAMPLE_PER_LABEL = 3000
LEAST_EXAMPLES = 20
RECALL = 0.95
SUREST = 0.9
_FINDINGS = (
    "doc_id long, base array<struct<kind:int,start:int,end:int>>, "
    "candidates array<struct<start:int,end:int,found:boolean,shown:array<string>>>"
)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Findings of the fixed patterns as (start, kind, end), in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings of at least 12 token characters, except words in small letters."""
    return (m.span() for m in _LONG.finditer(text) if not _PLAIN_WORD.fullmatch(m[0]))


def _shown(text: str, begin: int, end: int) -> list[str]:
    """What the network sees: text before, ``SHOWN`` characters of the candidate, text after.

    A longer candidate has several windows, each half covered by the next; the last one ends with it.
    """
    before = text[max(0, begin - BEFORE) : begin].rjust(BEFORE, "\0")
    after = text[end : end + AFTER].ljust(AFTER, "\0")
    starts = [*range(begin, end - SHOWN, SHOWN // 2), max(begin, end - SHOWN)]
    return [before + text[at : min(end, at + SHOWN)].ljust(SHOWN, "\0") + after for at in starts]


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text or ""
            base = pattern_spans(text)
            covered = [(a, b) for a, _, b in base]
            other = [
                {"start": a, "end": b, "found": any(a < y and x < b for x, y in covered), "shown": _shown(text, a, b)}
                for a, b in candidates(text)
            ]
            rows.append(([{"kind": k, "start": a, "end": b} for a, k, b in base], other))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "base": [r[0] for r in rows], "candidates": [r[1] for r in rows]})


def character_features(windows: list[str]) -> np.ndarray:
    """Character classes of each position: (windows, positions, classes)."""
    codes = np.array([[min(ord(c), 127) for c in window] for window in windows], dtype=np.int64)
    return _CLASSES[codes]


def _character_classes() -> np.ndarray:
    groups = ["abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", "=:", "\"'", "+/", "_-", ".", "@", " \t\n", "\0"]
    out = np.zeros((128, len(groups) + 1), dtype=np.float32)
    for i, group in enumerate(groups):
        out[[ord(c) for c in group], i] = 1
    out[out.sum(1) == 0, -1] = 1
    return out


_CLASSES = _character_classes()


class CharacterNetwork(NamedTuple):
    """One convolution, the largest response of each filter per region, and a logistic output."""

    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float
    threshold: float

    WIDTH = 5
    REGIONS = ((0, BEFORE), (BEFORE, BEFORE + SHOWN), (BEFORE + SHOWN - WIDTH, BEFORE + SHOWN + AFTER - WIDTH + 1))

    def probability(self, windows: list[str]) -> np.ndarray:
        """How much each window looks like a finding."""
        parts = (windows[i : i + 512] for i in range(0, len(windows), 512))
        return np.concatenate([np.empty(0), *(_forward(character_features(part), self)[0] for part in parts)])


def _forward(x: np.ndarray, net: CharacterNetwork) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    patches = np.lib.stride_tricks.sliding_window_view(x, net.WIDTH, axis=1).reshape(len(x), x.shape[1] - net.WIDTH + 1, -1)
    response = np.maximum(patches @ net.filters + net.filter_bias, 0)
    at = np.stack([a + response[:, a:b].argmax(1) for a, b in net.REGIONS], axis=1)
    pooled = np.take_along_axis(response, at.reshape(len(x), -1, response.shape[2]), axis=1)
    hidden = pooled.reshape(len(x), -1)
    return 1 / (1 + np.exp(-np.clip(hidden @ net.weights + net.bias, -30, 30))), patches, at, hidden


def calibrated(net: CharacterNetwork, windows: list[str], labels: np.ndarray) -> CharacterNetwork:
    """Stretch and shift the output so that held-out windows are findings as often as it says.

    This is Platt's method: a logistic regression on the output, with targets a little inside 0 and 1.
    """
    p = np.clip(net.probability(windows), 1e-12, 1 - 1e-12)
    score = np.log(p / (1 - p))
    spread = max(float(score.std()), 1e-6)
    x = np.stack((score / spread, np.ones(len(score))), axis=1)
    good = labels.sum()
    wanted = np.where(labels, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    line = np.array([1.0, 0.0])
    for _ in range(100):
        now = 1 / (1 + np.exp(-x @ line))
        bend = (x * (now * (1 - now))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.clip(np.linalg.solve(bend, x.T @ (now - wanted)), -1, 1)
    stretch = max(line[0], 1e-3) / spread
    return net._replace(weights=net.weights * stretch, bias=float(net.bias * stretch + line[1]))


def train(windows: list[str], labels: np.ndarray, steps: int = 400, filters: int = 16) -> CharacterNetwork:
    """Fit the network by Adam on half of the windows and set its threshold on the others.

    Patterns label a window by the name before it, which would be all that a network learns. So
    each string is shown in the surroundings of another, and has to carry the decision. The other half calibrates the output. The threshold
    is a probability of ``SUREST``, or lower where it would lose more than ``1 - RECALL`` of the
    held-out findings.
    """
    rng = np.random.default_rng(7)
    places = [windows[i] for i in rng.permutation(len(windows))]
    windows = [place[:BEFORE] + w[BEFORE : BEFORE + SHOWN] + place[BEFORE + SHOWN :] for w, place in zip(windows, places)]
    x, held_out = character_features(windows), np.arange(len(windows)) % 2 == 1
    inputs, wanted = x[~held_out], labels[~held_out].astype(np.float32)
    size = CharacterNetwork.WIDTH * x.shape[2]
    regions = len(CharacterNetwork.REGIONS)
    values = [rng.normal(0, 0.3, (size, filters)), np.zeros(filters), rng.normal(0, 0.3, regions * filters), np.zeros(1)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(inputs), 128)
        net = CharacterNetwork(values[0], values[1], values[2], float(values[3][0]), 0.5)
        p, patches, at, hidden = _forward(inputs[rows], net)
        error = (p - wanted[rows]) / len(rows)
        back = (error[:, None] * values[2] * (hidden > 0)).reshape(len(rows), regions, filters)
        at = at.reshape(len(rows), regions, filters)
        used = patches[np.arange(len(rows))[:, None, None], at]
        slopes = [np.einsum("nrfs,nrf->sf", used, back), back.sum((0, 1)), hidden.T @ error, np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            values[i] = values[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    net = CharacterNetwork(values[0], values[1], values[2], float(values[3][0]), 0.5)
    net = calibrated(net, [w for w, h in zip(windows, held_out) if h], labels[held_out])
    good = net.probability([w for w, h, label in zip(windows, held_out, labels) if h and label])
    return net._replace(threshold=min(SUREST, float(np.quantile(good, 1 - RECALL))) if len(good) else 2.0)


def _sample(findings: DataFrame) -> tuple[list[str], np.ndarray]:
    """Up to ``SAMPLE_PER_LABEL`` distinct windows of each label, picked by hash."""
    windows = findings.select(F.inline("candidates")).select("found", F.explode("shown").alias("shown")).distinct()
    rows = []
    for found in (True, False):
        order = F.xxhash64("shown"), "shown"
        rows += windows.where(F.col("found") == found).orderBy(*order).limit(SAMPLE_PER_LABEL).collect()
    rows.sort(key=lambda r: hash_order(r.shown))
    return [r.shown for r in rows], np.array([r.found for r in rows], dtype=bool)


def hash_order(window: str) -> int:
    """A fixed shuffling of windows, so that both halves hold both labels."""
    return int.from_bytes(window.encode("utf-8", "replace"), "little") % 1_000_003


def scan(docs: DataFrame) -> DataFrame:
    """Find secrets in whole texts: ``doc_id`` and ``spans``.

    ``spans`` lists ``kind`` (an index into :data:`KINDS`), ``start`` and ``end`` in code
    points, end exclusive, by start and kind. Findings of the patterns always stay; the
    network only adds strings that they don't touch.

    Defined cases: null and empty texts have no spans; a null ``doc_id`` stays null; repeated
    rows are scanned one by one; where fewer than ``LEAST_EXAMPLES`` candidates of either
    label exist, no network is trained and only patterns count; other columns are ignored.
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _find(frames)

    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    findings = docs.select(*columns).mapInPandas(find, _FINDINGS).checkpoint()
    windows, labels = _sample(findings)
    added = F.expr("filter(base, x -> false)")
    if min(labels.sum(), (~labels).sum()) >= LEAST_EXAMPLES:
        net = train(windows, labels)

        @F.pandas_udf("array<boolean>")
        def judge(rows: pd.Series) -> pd.Series:
            shown = [candidate for row in rows for candidate in row]
            starts = np.cumsum([0] + [len(candidate) for candidate in shown])[:-1]
            sure = net.probability([window for candidate in shown for window in candidate]) >= net.threshold
            found = np.logical_or.reduceat(sure, starts) if shown else sure
            return pd.Series([part.tolist() for part in np.split(found, np.cumsum([len(row) for row in rows])[:-1])])

        findings = findings.withColumn("judged", judge(F.expr("transform(candidates, c -> c.shown)")))
        chosen = F.expr("filter(candidates, (c, i) -> judged[i] AND NOT c.found)")
        added = F.transform(chosen, lambda c: F.struct(F.lit(KINDS.index("learned")).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    ordered = F.array_sort(F.transform(F.concat("base", added), lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return findings.select("doc_id", ordered.alias("spans"))
