"""The language model: a proper distribution, whose contexts are all words of the corpus."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorscope.llm import maxent_lm


def test_chances_sum_to_one():
    """Made-up counts of 3000 words, of which 1024 are frequent, after some training steps."""
    rng = np.random.default_rng(2)
    counts = np.sort(rng.integers(1, 500, size=3000))[::-1].astype(float)
    endings = rng.integers(maxent_lm.ENDINGS, size=3000)
    others = 1 + np.bincount(endings[1024:], counts[1024:] + 1, maxent_lm.ENDINGS)
    model = maxent_lm.MaxentModel(counts[:1024], endings, others, rng.random((1024, 128)), 12)
    text = rng.integers(3000 + 32 * 50, size=20_000).astype(np.int32)
    seen, seen_places = np.zeros(2**12), np.zeros(len(model.place_weights))
    for x in maxent_lm.Contexts.of([text]).batches(4096):
        model.update(x, 1.0, seen, seen_places)
    assert seen.sum() == 3 * len(text)
    for last, skipped in ((-1, -1), (5, -1), (2999, 7), (4000, 2000)):
        every = np.arange(3000 + maxent_lm.ENDINGS, dtype=np.int32)  # the last ones stand for unseen words of each ending
        x = maxent_lm.Contexts(every, np.full_like(every, last), np.full_like(every, skipped))
        parts = np.where(every < 1024, 1, np.append(counts + 1, np.ones(maxent_lm.ENDINGS)))
        assert (10 ** model.log10(x) * parts).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("dictionary", [200_000, 50])
def test_rare_words_say_what_follows(spark, monkeypatch, dictionary):
    """Made-up texts: 1100 common words, and rarer ones of which each is followed by its own."""
    monkeypatch.setattr(maxent_lm, "DICTIONARY_WORDS", dictionary)
    rng = np.random.default_rng(3)
    common = [f"{x}{'aeiou'[x % 5]}" for x in range(1100)]
    pairs = [("gorba", "mipfen"), ("tulva", "resko")]
    texts = [" ".join(rng.permutation(common)) for _ in range(80)] + [" ".join(p) for p in pairs * 60]
    asked = [f"{a} {b}" for a, _ in pairs for _, b in pairs]
    rows = [(i, t) for i, t in enumerate(asked)] + [(10 + i, t) for i, t in enumerate(texts)]
    scored = maxent_lm.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 10)
    own, mixed, mixed_too, own_too = [r["score"] for r in scored.where("doc_id < 10").orderBy("doc_id").collect()]
    assert own + own_too > mixed + mixed_too + 0.3


def test_dictionary_holds_no_more_than_it_may(spark, monkeypatch):
    monkeypatch.setattr(maxent_lm, "DICTIONARY_WORDS", 10)
    for sizes in ([7] * 30, [100] * 3 + [90] * 5 + [2] * 9, [5] * 4, []):
        counts = spark.createDataFrame([(bytes([i]), n) for i, n in enumerate(sizes)], "word binary, n long")
        held = counts.where(F.col("n") >= maxent_lm._least_count(counts)).count()
        assert held == {30: 0, 17: 8, 4: 4, 0: 0}[len(sizes)]
