"""Removal of lines that several documents share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
NO_POSITIONS = "CAST(array() AS array<int>)"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line that is long enough, with two hashes of its normalised form."""
    trimmed = F.transform(F.split(ascii_lower(F.col("text")), "\n", -1), lambda line: F.btrim(line, F.lit(WHITESPACE)))
    hashed = F.transform(
        trimmed,
        lambda line: F.when(
            F.char_length(line) >= min_chars, F.struct(F.xxhash64(line).alias("hash_a"), F.hash(line).alias("hash_b"))
        ),
    )
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(hashed).alias("position", "key"))
        .where("key IS NOT NULL")
        .select("doc_id", "text_hash", "position", "key.*")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2, counts: bool = True) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, except from the smallest ``doc_id``.

    Lines are split at ``\\n`` and compared without ASCII white space at either end and with
    A-Z in lower case; normalised lines under ``min_chars`` code points always stay. Returns
    the documents with ``text`` rebuilt from the lines that stay, in order, and with ``counts``
    the columns ``n_lines`` (before dropping) and ``n_dropped``.

    Defined cases: a null text stays null and counts as one line; rows that repeat a
    ``doc_id`` are one document, so they don't drop each other's lines; all rows without a
    ``doc_id`` are one document that never keeps a shared line while a numbered one has it;
    an empty table gives an empty result; other columns are carried along, whatever their
    names, but for those that the two counts replace.
    """
    lines = _line_keys(docs, min_chars)
    repeated = (
        lines.groupBy("hash_a", "hash_b", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("hash_a", "hash_b")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_docs)
        .select("hash_a", "hash_b", "keeper")
        .checkpoint()
    )
    dropped = (
        lines.join(repeated, ["hash_a", "hash_b"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set("position").alias("_dropped"))
    )
    text = F.col("row.text")
    split = F.split(text, "\n", -1)
    places = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_dropped"))
    rebuilt = F.array_join(F.transform(places, lambda i: F.get(split, i)), "\n")
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    # Within one column, the documents' own columns can't be taken for those used here.
    joined = docs.select(F.struct("*").alias("row")).join(dropped, same, "left").select(
        F.col("row").withField("text", F.when(F.col("_dropped").isNull(), text).otherwise(rebuilt)).alias("row"),
        F.when(text.isNull(), 1).otherwise(F.size(split)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    if not counts:
        return joined.select("row.*")
    added = ("n_lines", "n_dropped")
    return joined.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in added), *added)
