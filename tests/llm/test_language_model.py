"""The language model against Kneser-Ney counted with dictionaries."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casebook.llm import jobs, language_model
from casebook.llm.language_model import fit_language_model, text_scores

WORDS = [f"w{i}" for i in range(40)]


def made_up_texts(n, seed=3):
    """Texts in which a word often calls for the next one."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        at, words = rng.randrange(40), []
        for _ in range(rng.randrange(60)):
            at = (at + 1) % 40 if rng.random() < 0.6 else min(int(rng.expovariate(0.1)), 39)
            words.append(WORDS[at].upper() if rng.random() < 0.1 else WORDS[at])
        texts.append(" ".join(words))
    return texts


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["</s>"]


class PlainModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, {order: Counter()}
        for text in texts:
            words = ["<s>"] * (order - 1) + tokens(text)
            self.counts[order].update(tuple(words[i : i + order]) for i in range(len(words) - order + 1))
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(gram[1:] for gram in self.counts[n + 1])
        self.uses = Counter(word for text in texts for word in tokens(text))
        self.cuts = {}
        for n, counts in self.counts.items():
            of = Counter(counts.values())
            self.cuts[n] = (0, 0.5, 1.0, 1.5)
            if all(of[i] for i in (1, 2, 3, 4)):
                y = of[1] / (of[1] + 2 * of[2])
                cuts = [i - (i + 1) * y * of[i + 1] / of[i] for i in (1, 2, 3)]
                if all(0 < cut <= i for i, cut in enumerate(cuts, 1)):
                    self.cuts[n] = (0, *cuts)

    def chance(self, gram):
        if not gram:
            return 1 / (len(self.uses) + 1)
        n = len(gram)
        after = [c for other, c in self.counts[n].items() if other[:-1] == gram[:-1]]
        if not after:
            return self.chance(gram[1:])
        count, cut = self.counts[n][gram], self.cuts[n]
        rest = sum(cut[min(c, 3)] for c in after)
        return (count - cut[min(count, 3)] + rest * self.chance(gram[1:])) / sum(after)

    def score(self, text):
        words = ["<s>"] * (self.order - 1) + tokens(text)
        grams = [tuple(words[i : i + self.order]) for i in range(len(words) - self.order + 1)]
        total, known = sum(self.uses.values()), len(self.uses)
        base = sum(math.log10((self.uses[g[-1]] + 0.5) / (total + 0.5 * (known + 1))) for g in grams)
        return len(grams), sum(self.uses[g[-1]] > 0 for g in grams), base, sum(math.log10(self.chance(g)) for g in grams)


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, count int, part string")


@pytest.mark.parametrize("order", [2, 3])
def test_matches_counts_in_dictionaries(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "COUNTED_TOKENS", 500)
    texts = made_up_texts(60) + [None, "", " \n", "w1", "w1"]
    plain = PlainModel(texts, order)
    model = fit_language_model(frame(spark, texts), order=order)
    held_out = made_up_texts(15, seed=9) + [None, "never seen w1 w2", "w1 w2 never", "\u00fc \U0001f600 x\u00a0y"]
    got = frame(spark, held_out).select("doc_id", text_scores(model, F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    for row in got:
        assert tuple(row)[1:] == pytest.approx(plain.score(held_out[row.doc_id]))
    # after any words, the chances of all next words add up to 1
    for before in [("w1", "w2"), ("<s>", "<s>"), ("never", "w3")]:
        words = [*plain.uses, "unknown"]
        assert sum(plain.chance((before + (word,))[-order:]) for word in words) == pytest.approx(1)


def test_without_training_texts(spark):
    model = fit_language_model(frame(spark, ["a"]).limit(0))
    row = frame(spark, ["a b"]).select(text_scores(model, F.col("text")).alias("s")).first().s
    assert tuple(row) == (3, 0, pytest.approx(0), pytest.approx(0))


def test_job_learns_from_the_other_documents_and_tells_their_word_order(spark, scratch):
    texts = made_up_texts(300) + [None, ""]
    frame(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.document_likelihoods(spark, scratch).collect()
    aside = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    plain = PlainModel([t for i, t in enumerate(texts) if not aside(i)], language_model.ORDER)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        size, known, base, score = plain.score(texts[row.doc_id])
        assert (row.held_out, row.n_tokens, row.n_known) == (aside(row.doc_id), size, known)
        assert row.train_tokens == sum(plain.uses.values())
        assert (row.base_score, row.score) == (pytest.approx(base), pytest.approx(score))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)
