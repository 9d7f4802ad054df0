"""The backoff language model against a plain recursive version, on small texts made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cargolens.llm import language_model

START, END = "<start>", "<end>"
DOCS = "doc_id long, text string, key string, block long, held_out string"


class PlainModel:
    """The same model held in dictionaries."""

    def __init__(self, texts):
        self.single, self.pairs = Counter(), defaultdict(Counter)
        for tokens in texts:
            self.single.update(tokens)
            for before, word in zip([START, *tokens], tokens, strict=False):
                self.pairs[before][word] += 1
        met = Counter(n for after in self.pairs.values() for n in after.values())
        self.keep = lambda r: (r + 1) * met[r + 1] / (r * met[r]) if r <= 5 and met[r] and 0 < (r + 1) * met[r + 1] / (
            r * met[r]) < 1 else r / (r + 1)

    def base(self, word):
        return (self.single[word] + 1) / (self.single.total() + len(self.single) + 1)

    def chance(self, word, before):
        after = self.pairs.get(before)
        if not after:
            return self.base(word)
        if word in after:
            return self.keep(after[word]) * after[word] / after.total()
        left = 1 - sum(self.keep(n) * n for n in after.values()) / after.total()
        return left / (1 - sum(map(self.base, after))) * self.base(word)


def tokens_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), END]


def made_up_texts():
    rnd = random.Random(3)
    words = ["The", "crane", "lifts", "a", "box", "é", " x", "of", "tea"]
    texts = [" ".join(rnd.choices(words[:rnd.randint(2, 9)], k=rnd.randint(1, 40))) for _ in range(60)]
    return [None, "", " \n\t", *texts, *["the same line"] * 12, "never met before", "x" * 5000 + " the\x0bbox", "crane " * 3000]


@pytest.mark.parametrize("block", [language_model.BLOCK, 50])
def test_scores_equal_the_plain_models(spark, monkeypatch, block):
    monkeypatch.setattr(language_model, "BLOCK", block)
    monkeypatch.setattr(language_model, "BUCKET", 40)
    texts = made_up_texts()
    held_out = [i % 4 == 1 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "k", 1, "h") for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = {r.doc_id: r for r in language_model.katz_scores(docs, F.col("doc_id") % 4 == 1).collect()}
    model = PlainModel([tokens_of(t) for t, out in zip(texts, held_out, strict=True) if not out])
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        tokens, r = tokens_of(text), rows[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[i], len(tokens), model.single.total())
        assert r.n_known == sum(model.single[t] > 0 for t in tokens)
        assert r.base_score == pytest.approx(sum(math.log10(model.base(t)) for t in tokens), rel=1e-9)
        assert r.score == pytest.approx(sum(math.log10(model.chance(t, b)) for b, t in zip([START, *tokens], tokens, strict=False)),
                                        rel=1e-9)
    for before in [START, *list(model.single)[:10], "unknown"]:
        assert sum(model.chance(w, before) for w in [*model.single, "unknown"]) == pytest.approx(1)


def test_tables_without_texts_or_without_training(spark):
    none = spark.createDataFrame([], DOCS)
    assert language_model.katz_scores(none, F.lit(False)).collect() == []
    docs = spark.createDataFrame([(1, "a b", "k", 1, "h"), (1, "a b", "k", 1, "h"), (None, None, None, None, None)], DOCS)
    assert [r[1:] for r in language_model.katz_scores(docs, F.lit(True)).orderBy("doc_id").collect()] == [
        (True, 1, 0, 0, 0.0, 0.0), (True, 3, 0, 0, 0.0, 0.0), (True, 3, 0, 0, 0.0, 0.0)]
    named = docs.select(F.lit("a").alias("doc_id"), "text")
    assert {r.doc_id for r in language_model.katz_scores(named, F.lit(None).cast("boolean")).collect()} == {"a"}
