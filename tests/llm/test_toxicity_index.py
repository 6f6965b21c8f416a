"""The example index against a plain search of all examples."""

import tracemalloc

import numpy as np

from deskpulse.llm import toxicity
from deskpulse.session import ship_package


def _texts(rng, count):
    # Made-up words; low numbers are far more frequent than high ones.
    return [" ".join(f"{chr(97 + k % 26)}{'x' * (k // 26)}" for k in rng.zipf(1.3, 30) if k < 400) for _ in range(count)]


def test_cosines_and_votes_equal_a_plain_search(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_ROWS", 8)
    monkeypatch.setattr(toxicity, "COMMON_WORDS", 20)
    monkeypatch.setattr(toxicity, "STEP_TEXTS", 7)
    rng = np.random.default_rng(5)
    texts = _texts(rng, 300)
    asked = [*texts[:5], *_texts(rng, 40), "", None, "neverseen"]
    bags = [(words, counts) for _, words, counts in toxicity._bags(texts)]
    words = np.unique(np.concatenate([x for x, _ in bags]))
    terms, counts = np.searchsorted(words, np.concatenate([x for x, _ in bags])), np.concatenate([x for _, x in bags])
    sizes, toxic, weights = np.array([len(x) for x, _ in bags]), rng.integers(0, 2, 300), rng.random(len(words)) + 0.01
    index = toxicity._Index(words, weights, np.arange(300), toxic, sizes, terms, counts)

    def units(bags):
        found = np.zeros((len(bags), len(words)))
        for row, (these, n) in zip(found, bags):
            known = np.isin(these, words)
            at = np.searchsorted(words, these[known])
            row[at] = (1 + np.log(n[known])) * weights[at]
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-30)

    plain = units([(x, n) for _, x, n in toxicity._bags(asked)]) @ units(bags).T
    ids = np.array([*range(5), *range(1000, 1000 + len(asked) - 5)])
    plain[range(5), range(5)] = 0  # no row is its own example
    for cosines, (vote, closest) in zip(plain, index.votes(ids, asked)):
        least = max(np.sort(cosines)[-toxicity.NEIGHBOURS], toxicity.SAME)
        near = cosines >= least - toxicity.SAME / 2
        near &= cosines > 0
        votes = np.where(near, cosines**2, 0)
        assert abs(vote - (votes @ toxic + index.base) / (votes.sum() + 1)) < 1e-3
        assert np.allclose(cosines[closest], np.sort(cosines)[::-1][: len(closest)], atol=1e-4)


def test_calibration_rises_and_follows_the_rates():
    votes, toxic = np.array([0.1, 0.2, 0.3, 0.7, 0.8, 0.9]), np.array([0, 1, 0, 1, 1, 1])
    points, rates = toxicity._calibration(votes, toxic, 0.5)
    assert rates == sorted(rates) and points == sorted(points)
    assert np.interp(0.2, points, rates) < 0.5 < np.interp(0.8, points, rates)


def test_word_frequencies_reach_the_driver_without_an_object_for_each_word(spark):
    ship_package(spark)
    # Made-up words of letters only; the first is in both texts.
    names = ["".join(chr(97 + k // 26**place % 26) for place in range(4)) for k in range(200_000)]
    documents = spark.createDataFrame([(" ".join(names),), (names[0],)], "text string")
    words = np.unique(np.concatenate([x for _, x, _ in toxicity._bags(names)]))
    first = np.searchsorted(words, next(toxicity._bags(names[:1]))[1][0])
    tracemalloc.start()
    try:
        found = toxicity._rarity(documents, words)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.isclose(found[first], 1) and np.allclose(np.delete(found, first), np.log(3 / 2) + 1)
    assert most < 100 * len(words)
