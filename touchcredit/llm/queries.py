"""Ready-made jobs over a folder of corpus tables, each taking ``(spark, tables_dir)``.

``tables_dir`` holds ``documents.parquet`` (``doc_id, text, lang, source, n_chars``),
``labels.parquet`` (``doc_id, quality``), ``embeddings.parquet`` (``vec_id, embedding``) and
``pages.parquet`` (``page_id, url, html``).
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import (
    circulant_minhash,
    importance_sampling,
    line_dedup,
    piece_transducer,
    secret_scan,
    source_mixing,
    token_store,
    vector_graph,
    voronoi_topk,
    web_archive,
)
from touchcredit.llm.vectors import is_usable

END_ID = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can write to, as the session names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder if ":" in folder else f"file://{folder}"


def selected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn for their likeness to good text: ``doc_id, log_weight, sample_key``."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    selection, scores = importance_sampling.fit(docs, labels)
    return scores.where(F.col("sample_key") >= selection.smallest_key)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products, in 1/64 steps, of every vector whose id divides by 20."""
    vectors = _table(spark, tables_dir, "embeddings").where(is_usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")
    vectors = vectors.select("vec_id", steps)
    return voronoi_topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_graph.near_duplicate_vectors(vectors, 0.9)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups on three-word shingles at a similarity of 85%."""
    return circulant_minhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, percent=85)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of each document, with its source's size and target."""
    plan = source_mixing.mixing_plan(_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "copies", "source")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, as counts and as ``kind:start:end`` lists."""
    names = F.array(*map(F.lit, secret_scan.KINDS))
    found = secret_scan.scan(_table(spark, tables_dir, "documents"))

    def count(kind: int) -> Column:
        of_kind = F.filter("spans", lambda s: s["kind"] == kind)
        return F.size(of_kind).cast("long").alias(f"n_{secret_scan.KINDS[kind]}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    base = listed(F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("learned")))
    counts = [count(kind) for kind in range(len(secret_scan.KINDS))]
    return found.select("doc_id", *counts[:3], F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[3])


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    model = piece_transducer.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_transducer.encode_pieces(_table(spark, tables_dir, "documents").select("doc_id", "text"), model).drop("text")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of each document's text after line de-duplication."""
    cleaned = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files, read them back and sum them up."""
    folder = shared_folder(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_store.write_tokens(_table(spark, tables_dir, "documents"), folder, tokenizer, END_ID)
    tokens = token_store.read_tokens(spark, files, folder)
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files, index them, and read every record back by the index."""
    folder = shared_folder(spark)
    index = web_archive.merge_index(web_archive.write_archives(_table(spark, tables_dir, "pages"), folder))
    records = web_archive.read_archives(index, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_order")
