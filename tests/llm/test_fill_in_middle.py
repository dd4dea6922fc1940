"""Fill-in-the-middle texts against a plain rearrangement, and the rank index on its own."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from casebook.llm import jobs
from casebook.llm.fill_in_middle import MAX_ERROR, RankIndex, fill_in_middle, restored

TEXTS = [
    None, "", " ", "\n\t", "one", " one", "one ", "a b", "ä  ö ü\x0b😀 z ", "x" * 3000, "has <P> a mark", "<<S>", "ends in < P", "<", "< <S",
    *("word " * n + "é" * (n % 3) for n in range(60)), ("long " * 400 + "y" * 5000 + "\n") * 20,
]


def rearranged(doc_id, text):
    """Plain statement of the rule: (n, form, prefix characters, middle characters, output)."""
    text = text or ""
    ends = [0] + [m.end() for m in re.finditer(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)]
    digits = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    start, end = sorted((ends[h[0] % len(ends)], ends[h[1] % len(ends)]))
    prefix, middle, suffix = "<P>" + text[:start], "<M>" + text[start:end], "<S>" + text[end:]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(ends) - 1, "plain", None, None, text
    form, output = ("spm", suffix + prefix + middle) if h[3] % 100 < 80 else ("psm", prefix + suffix + middle)
    return len(ends) - 1, form, start, end - start, output


def test_matches_the_plain_rule_and_comes_back(spark):
    rows = [(i, text, 7) for i, text in enumerate(TEXTS * 3)] + [(None, "no id", 7), (4, "one", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    found = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:-1] for r in found), key=repr) == sorted(((i, *rearranged(i, t)) for i, t, _ in rows), key=repr)
    assert sorted(r.back for r in found) == sorted(t or "" for _, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_digests_of_the_job(spark, scratch):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = sorted(tuple(r) for r in jobs.middle_filling_texts(spark, scratch).collect())
    assert got == [(i, *(r := rearranged(i, t))[:4], sha(r[4]), sha(t or "")) for i, t in rows]


def test_rank_index_is_exact_with_small_corrections():
    rng = np.random.default_rng(1)
    for steps in [rng.integers(0, 9, 5000), rng.zipf(1.3, 5000).clip(max=10**9), [0], [5, 10**12, 1], np.zeros(3000, int)]:
        places = np.cumsum(steps)
        index = RankIndex(places)
        assert (index[np.arange(len(places))] == places).all()
        assert index.residuals.dtype == np.int8 and abs(index.residuals.astype(int)).max() <= MAX_ERROR
