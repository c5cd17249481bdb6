"""Secrets that no pattern describes. All secrets and texts are made up for the test."""

from __future__ import annotations

import random
import string

import pytest

from touchcredit.llm import secret_scan

LETTERS = string.ascii_letters + string.digits
WORDS = "release section archive customer report invoice january summary gallery product review station harbour".split()


def _key(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(LETTERS, k=length))


def _harmless(rng: random.Random) -> str:
    a, b, c = rng.sample(WORDS, 3)
    number = rng.randrange(1, 4000)
    return rng.choice(
        [f"{a}-{b}-{number}", f"www.{a}.com/{b}/{c}", f"{a}_{b}.{c}", f"{a}{b.title()}{c.title()}", f"2024-{number}-{a}", f"{a}/{b}/{number}/{c}.html", f"{a}@{b}-{c}.org"]
    )


@pytest.fixture(scope="module")
def scanned(spark):
    """Texts with known findings, harmless strings, and a few secrets without any telling word."""
    rng, texts, planted = random.Random(5), [], {}
    for i in range(1500):
        text = f"see {_harmless(rng)} and {_harmless(rng)} for the {rng.choice(WORDS)}"
        if i % 3 == 0:
            text += f" with api_key={_key(rng, rng.randrange(20, 44))} set"
        elif i % 50 == 1:
            secret = _key(rng, 32)
            if i % 100 == 1:  # at the end of a string of 200 characters
                path = "hooks." + "/".join(rng.choices(WORDS, k=40))
                secret = path[: 200 - 33] + "/" + secret
            begin = len(text) + len(" then use ")
            text += f" then use {secret} there"
            planted[i] = (begin, begin + len(secret))
        texts.append((i, text))
    found = secret_scan.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    learned = {(r.doc_id, s.start, s.end) for r in found for s in r.spans if s.kind == secret_scan.KINDS.index("learned")}
    return learned, {(i, *span) for i, span in planted.items()}


def test_network_finds_what_no_pattern_does(scanned):
    learned, planted = scanned
    right = len(learned & planted)
    assert right >= 0.9 * len(planted)
    assert right >= 0.8 * len(learned)


def test_a_secret_at_the_end_of_a_long_string_is_found(scanned):
    learned, planted = scanned
    long = {span for span in planted if span[2] - span[1] == 200}
    assert long and len(learned & long) >= 0.8 * len(long)
