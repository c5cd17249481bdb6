"""Group the spelling variants of words: misspellings point to the frequent word beside them.

Two words are near if one inserted, deleted or replaced letter turns one into the other. One
edit leaves the first half of a word or its second half untouched, so words are compared only
within blocks that share a half. A block holds a bit-sliced index: for each position and
letter, a set of words as the bits of an integer. A word is matched against the whole block at
once, letter by letter, with a few operations on such sets: one set of words that agree so far
and one for each kind of error already spent. No pair of words is ever written out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as frequent as a word its form must be.
FORM_RATIO = 10
#: Words in one index; larger blocks are cut into parts, each compared with each.
BLOCK_WORDS = 50_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RUN = "[a-zÀ-ÿ]+"
_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def document_words(documents: DataFrame) -> DataFrame:
    """Every word of every text, as ``doc_id, word``: runs of Latin letters, A to Z lower-cased."""
    lower = F.translate("text", _UPPER, _UPPER.lower())
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(_RUN), F.lit(0))).alias("word"))


class BlockIndex:
    """Words of ``length`` letters or one more, with a set of words per position and letter.

    Words are given in order of preference, so the lowest bit of a set is the best of it.
    """

    def __init__(self, words: list[str], length: int):
        self.length = length
        self.every = (1 << len(words)) - 1
        self.short = 0
        self.slices: dict[int, dict[str, int]] = defaultdict(dict)
        for place, word in enumerate(words):
            bit = 1 << place
            if len(word) == length:
                self.short |= bit
            for position, letter in enumerate(word):
                at = self.slices[position]
                at[letter] = at.get(letter, 0) | bit

    def near(self, word: str, half: int, same_half: bool) -> int:
        """The set of words one edit away from ``word``.

        ``half`` letters at the start count apart: with ``same_half`` all words of the block
        are known to share them, otherwise words that share them are left out.
        """
        exact, start = self.every, half if same_half else 0
        begins_alike = 0
        slices = self.slices
        if len(word) == self.length:
            replaced = longer = 0
            for i in range(start, len(word)):
                if i == half and not same_half:
                    begins_alike = exact
                letter = word[i]
                here = slices[i].get(letter, 0)
                replaced = replaced & here | exact & ~here
                longer = (longer | exact) & slices[i + 1].get(letter, 0)
                exact &= here
            found = replaced & self.short | (longer | exact) & ~self.short
        else:
            shorter = 0
            for i in range(start, len(word)):
                if i == half and not same_half:
                    begins_alike = exact
                letter = word[i]
                shorter = shorter & slices[i - 1].get(letter, 0) | exact
                exact &= slices[i].get(letter, 0)
            found = shorter & self.short
        return found & ~begins_alike


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int, int], list[tuple]]]:
    """Rows of each cell of a block, which may begin in one batch and end in another."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for cell, group in groupby(rows, key=itemgetter(0, 1, 2)):
        yield cell, list(group)


def _match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the words of each cell's row part against the index of its column part."""
    out: list[tuple] = []
    for (key, row, column), members in _blocks(batches):
        if len(members) == 1:
            continue
        length, same_half = int(key[1 : key.index(":")]), key[0] == "<"
        indexed = [(word, n) for *_, part, word, n in members if part == column]
        index = BlockIndex([word for word, _ in indexed], length)
        for *_, part, word, n in members:
            if part == row and (found := index.near(word, length // 2, same_half)):
                form, form_n = indexed[(found & -found).bit_length() - 1]
                out.append((word, found.bit_count(), form_n, form))
        if len(out) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _NEAR.types)], schema=_NEAR)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _NEAR.types)], schema=_NEAR)


def _keys(min_length: int) -> Column:
    """The blocks of a word: by either half, among words as long and among those one shorter."""
    size = F.char_length("word")

    def halves(length: Column) -> Column:
        half = F.floor(length / 2).cast("int")
        name = F.concat(length.cast("string"), F.lit(":"))
        first = F.concat(F.lit("<"), name, F.substring(F.col("word"), F.lit(1), half))
        last = F.concat(F.lit(">"), name, F.right(F.col("word"), length - half))
        return F.array(first, last)

    return F.when(size > min_length, F.concat(halves(size), halves(size - 1))).otherwise(halves(size))


def near_words(vocabulary: DataFrame, min_length: int = MIN_LENGTH, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, n_near, form_n, form``: how many words are near, and the most frequent of them.

    ``vocabulary`` has distinct words of at least ``min_length`` letters and their counts ``n``.
    Equal counts go to the smaller word. Words without a near word are left out. A block of
    more than ``block_words`` words becomes a grid of cells, each comparing two parts of it.
    """
    keyed = vocabulary.select("word", "n", F.explode(_keys(min_length)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > block_words)
    parts = F.coalesce(F.ceil(F.col("count") / block_words), F.lit(1)).cast("int")
    placed = keyed.join(large, "key", "left").select("key", "word", "n", parts.alias("parts"), F.pmod(F.hash("word"), parts).alias("part"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    as_row = F.transform(others, lambda other: F.struct(F.col("part").alias("row"), other.alias("column")))
    as_column = F.transform(others, lambda other: F.struct(other.alias("row"), F.col("part").alias("column")))
    cells = placed.select("key", F.explode(F.array_union(as_row, as_column)).alias("cell"), "part", "word", "n")
    cells = cells.select("key", "cell.row", "cell.column", "part", "word", "n").repartition("key", "row", "column")
    ordered = cells.sortWithinPartitions("key", "row", "column", F.desc("n"), "word")
    found = ordered.mapInArrow(_match, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.rank")).alias("form_n"), "best.form"
    )


def follow(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms: ``word, root`` from ``word, form``.

    Every pass doubles the steps taken. Counts grow along a chain, so it never closes.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO
) -> DataFrame:
    """Words with the form they are a variant of: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row per occurrence in its column ``word``. Words of at least
    ``min_length`` letters and ``min_count`` occurrences ``n`` take part. A word's ``form`` is
    the most frequent near word (of equal ones the smallest), if at least ``ratio`` times as
    frequent, else null. ``root`` follows the forms to the last; a word without a form is its
    own. ``n_near`` counts near words.

    Defined cases: null words don't count; an empty table gives an empty result; other
    columns are ignored.
    """
    long_enough = words.select("word").where(F.char_length("word") >= min_length)
    vocabulary = long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).checkpoint()
    near = near_words(vocabulary, min_length)
    is_form = F.col("form_n") >= F.col("n") * ratio
    joined = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = follow(joined.where(F.col("form").isNotNull()))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
