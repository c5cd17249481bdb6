"""Document operators against plain Python versions, on odd rows and empty tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from touchcredit.llm import circulant_minhash, importance_sampling, line_dedup, source_mixing

WHITESPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, size):
    words = (text or "").translate(LOWER).encode().split()
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def test_near_duplicates_match_all_pairs(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(0, " ".join(base))]
    for i in range(1, 40):
        changed = list(base)
        for at in range(i % 5):
            changed[(7 * i + 11 * at) % 60] = f"new{i}"
        rows.append((i, " ".join(changed)))
    sets = {i: shingle_set(t, 3) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = circulant_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert 1 < len(set(group.values())) < len(group)


def test_near_duplicates_on_odd_rows(odd_documents, no_documents):
    rows = circulant_minhash.near_duplicates(odd_documents, 3, 85).collect()
    assert len(rows) == odd_documents.count()
    components = {r.doc_id: r.component_id for r in rows if r.doc_id not in (None, 11)}
    assert components == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8, 10: 10}
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)
    left = circulant_minhash.drop_near_duplicates(odd_documents, 3, 85)
    assert left.columns == odd_documents.columns
    assert Counter(r.doc_id for r in left.collect()) == {i: 1 for i in (1, 3, 4, 5, 6, 8, 10)} | {11: 2, None: 1}
    assert circulant_minhash.near_duplicates(no_documents).count() == 0


def test_rows_are_told_apart_by_id_and_text(spark):
    base = [f"w{i}" for i in range(40)]
    a, b, c = (" ".join(f"{name}{w}" for w in base) for name in "abc")
    rows = [(1, a), (1, b), (1, b + " end"), (2, b), (3, a + " end"), (3, c), (3, c), (None, c), (None, "d" + a), (None, "d" + a), (None, "only here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(map(tuple, circulant_minhash.drop_near_duplicates(docs).collect()), key=str)
    texts = Counter(text.removesuffix(" end") for _, text in left)
    assert texts == {a: 1, b: 1, c: 1, "only here": 1}
    assert Counter(i for i, _ in left) == {1: 2, 3: 1, None: 1}
    components = {(r.doc_id, r.component_id) for r in circulant_minhash.near_duplicates(docs).collect()}
    assert components == {(1, 1), (2, 1), (3, 1), (3, 3), (None, None)}


def expected_lines(rows):
    def key(line):
        return line.strip(WHITESPACE).translate(LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            found = holders[key(line)] if len(key(line)) >= 10 else {i}
            if len(found) < 2 or i == min(x for x in found if x is not None):
                kept.append(line)
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(out)


def test_line_dedup_matches_python(odd_documents, no_documents):
    got = line_dedup.drop_repeated_lines(odd_documents)
    assert set(odd_documents.columns) < set(got.columns)
    rows = got.select("doc_id", "n_lines", "n_dropped", F.coalesce("text", F.lit(""))).collect()
    assert Counter(map(tuple, rows)) == expected_lines([(r.doc_id, r.text) for r in odd_documents.collect()])
    assert got.agg(F.sum("n_dropped")).first()[0] == 2
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def python_targets(sizes, weights, most):
    """Share again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mixing_reaches_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 50)), [None, "a", "b", "c", "d"][min(4, i % 9)]) for i in range(3000)]
    rows += [(5000, "tiny source", "A")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mixing.mixing_plan(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in plan:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    target = python_targets(sizes, source_mixing.WEIGHTS, source_mixing.MOST_COPIES)
    assert {r.source: r.target for r in plan} == pytest.approx(target)
    assert all(abs(taken[s] - target[s]) <= 25 for s in sizes)
    assert all(0 <= r.copies <= 3 for r in plan)
    assert Counter(map(tuple, plan)) == Counter(map(tuple, source_mixing.mixing_plan(docs.repartition(7)).collect()))


def test_mixing_repeats_documents(odd_documents, no_documents):
    mixed = source_mixing.mix_sources(odd_documents)
    assert mixed.columns == odd_documents.columns
    plan = source_mixing.mixing_plan(odd_documents).collect()
    assert len(plan) == odd_documents.count()
    assert mixed.count() == sum(r.copies for r in plan)
    assert source_mixing.mix_sources(no_documents).count() == 0


def test_selection_keeps_good_documents_held_out(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    known = labels.where("doc_id % 3 > 0")
    kept = importance_sampling.select_documents(docs, known).select("doc_id", F.lit(1).alias("kept"))
    judged = labels.where("doc_id % 3 = 0").join(kept, "doc_id", "left").groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0))))
    share = dict(map(tuple, judged.collect()))
    assert share[1] > 0.98
    assert share[0] < 0.05


def test_selection_on_odd_rows(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = importance_sampling.select_documents(odd_documents, none)
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count()
    labels = spark.createDataFrame([(1, 1, 0), (6, 1, 0), (8, 0, 0), (None, 1, 0)], none.schema)
    assert 0 < importance_sampling.select_documents(odd_documents, labels).count() <= odd_documents.count()
    assert importance_sampling.select_documents(no_documents, labels).count() == 0


def test_kth_largest_key_matches_sorting(spark):
    keys = spark.range(5000).select((F.sin("id") * F.col("id")).alias("sample_key"))
    ordered = sorted((r[0] for r in keys.collect()), reverse=True)
    for k in (1, 17, 2500, 5000):
        assert 0 <= ordered[k - 1] - importance_sampling.kth_largest_key(keys, k) < 1 / 65536
