"""Documents whose own columns are named like those an operator works with; all are made up."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from touchcredit.llm import circulant_minhash, line_dedup, piece_transducer, source_mixing

TAKEN = """_id _hash _dropped n_lines n_dropped text_hash row _doc _row _copy _copies nth copies _encoded encoded
component_id kept size part whole group _text p.q""".split()


@pytest.fixture(scope="module")
def clashing(odd_documents):
    """Each added column holds its own name and the document's number."""
    docs = odd_documents.drop("size")
    return docs.select("*", *(F.concat(F.lit(f"{name} "), F.col("bands").cast("string")).alias(name) for name in TAKEN))


def check(result, docs, replaced=()):
    """Every row's own columns are those it came with."""
    assert [c for c in result.columns if c not in replaced] == [c for c in docs.columns if c not in replaced]
    rows = result.collect()
    own = [name for name in TAKEN if name not in replaced]
    assert rows and all(row[name] == f"{name} {row['bands']}" for row in rows for name in own)
    return rows


def test_own_columns_are_left_alone(clashing):
    assert len(check(line_dedup.drop_repeated_lines(clashing, counts=False), clashing)) == clashing.count()
    check(line_dedup.drop_repeated_lines(clashing), clashing, ("n_lines", "n_dropped"))
    check(circulant_minhash.drop_near_duplicates(clashing), clashing)
    check(source_mixing.mix_sources(clashing), clashing)


def test_encoding_leaves_own_columns_alone(clashing, tokenizer_dir):
    model = piece_transducer.load_model(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    check(piece_transducer.encode_pieces(clashing, model), clashing, ("piece_ids", "n_pieces", "decodes"))


def test_unbroken_text_is_encoded_in_linear_time(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    transducer = piece_transducer.PieceTransducer(piece_transducer.load_model(path))
    text = "".join(f"{i:x}ab" for i in range(200_000))
    begun = time.perf_counter()
    ids = transducer.encode(text)
    assert time.perf_counter() - begun < 30
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_file=path).encode(text)


def test_many_equal_rows_are_mixed_like_others(spark):
    equal = spark.range(20_000).select(F.lit(1).cast("long").alias("doc_id"), F.lit("two words").alias("text"), F.lit("b").alias("source"))
    others = spark.range(5_000).select((F.col("id") + 2).alias("doc_id"), F.lit("one more text").alias("text"), F.lit("a").alias("source"))
    plan = source_mixing.mixing_plan(equal.unionByName(others))
    taken = {r.source: r for r in plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.max("target").alias("target")).collect()}
    assert all(abs(r.n - r.target) <= 3 for r in taken.values())
    assert Counter(r.copies for r in plan.where("source = 'b'").collect()).keys() == {0, 1}
