"""From raw documents to token ids: select, de-duplicate, mix, encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it leaves, with
their columns; the last one adds the token ids. Stages are written as Parquet and read
again, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchcredit.llm import circulant_minhash, importance_sampling, line_dedup, piece_transducer, source_mixing
from touchcredit.llm.queries import shared_folder


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents drawn for their likeness to text labelled good."""
    return importance_sampling.select_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds as well."""
    return line_dedup.drop_repeated_lines(docs, counts=False)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return circulant_minhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return source_mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_transducer.encode_pieces(docs, piece_transducer.load_model(path))


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_lines),
    ("near dedup", drop_copies),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` and return the encoded documents."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
