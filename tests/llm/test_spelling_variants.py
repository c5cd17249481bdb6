"""Spelling variants against a comparison of all pairs of words; all words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from touchcredit.llm import spelling_variants as variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(words):
    counts = {word: n for word, n in Counter(words).items() if word is not None and len(word) >= 7 and n >= 2}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(found, key=lambda w: (-counts[w], w)) for word, found in near.items() if found}
    forms = {word: form for word, form in best.items() if counts[form] >= 10 * counts[word]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def words():
    rng = random.Random(11)
    made = []
    for _ in range(40):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(7, 9)))
        made += [word] * rng.choice([2, 30, 400])
        for _ in range(8):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bé"]) + word[at + rng.randint(0, 1) :]
            made += [word] * rng.choice([1, 2, 3, 40])
    long = "x" * 2000
    return made + ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 30 + ["aaaaaaaaa"] * 300 + [long] * 2 + [long + "y"] * 20 + [None, "", "short"] * 5


def result(frame):
    return {row[0]: tuple(row[1:]) for row in frame.collect()}


def test_variants_equal_all_pairs(spark, words):
    data = spark.createDataFrame([(word, i) for i, word in enumerate(words)], "word string, n long")
    found = result(variants.spelling_variants(data))
    assert found == expected(words)
    assert sum(row[0] is not None for row in found.values()) > 20
    assert variants.spelling_variants(data.limit(0)).count() == 0


def test_large_blocks_are_compared_in_parts(spark, words):
    counts = [(word, n) for word, n in Counter(words).items() if word is not None and len(word) >= 7]
    vocabulary = spark.createDataFrame(counts, "word string, n long")
    assert result(variants.near_words(vocabulary, block_words=5)) == result(variants.near_words(vocabulary))


def test_words_are_runs_of_latin_letters(spark, odd_documents):
    data = spark.createDataFrame([(1, "Don't PANIC, Élan2go ÀB"), (2, None), (3, "")], "doc_id long, text string")
    got = [row.word for row in variants.document_words(data).collect()]
    assert got == ["don", "t", "panic", "Élan", "go", "Àb"]
    assert variants.document_words(odd_documents).count() > 30_000
