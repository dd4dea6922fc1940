"""Result columns of the corpus jobs against plain Python, and every stage of the pipeline.

All texts, credentials, URLs and labels below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import struct
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from casebook.llm import jobs
from casebook.llm.encoding import tokenizer_path

GOOD = ["the river", "of stone", "a quiet", "morning in", "the valley", "and people", "walked to", "their fields"]
BAD = ["click here", "buy now", "### $$$", "free free", "win |||", "!!! deal"]
SECRET = "password = hunter2hunter2"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, size int, plan string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def made_up_tables():
    rng = random.Random(5)
    texts = [" ".join(rng.choice(GOOD if i % 2 else BAD) for _ in range(rng.randint(40, 90))) for i in range(120)]
    texts[11] = texts[31] + " once"
    texts[13] = texts[33]
    texts[15] += f"\n{SECRET}\nAKIA{'Z7' * 9} 0123456789abcdef0"
    texts += [None, "", " \n", "word", "İ. <S>"]
    docs = [(i, text, rng.choice("ed"), rng.choice(["a", "b", None]), len(text or ""), 1, "x") for i, text in enumerate(texts)]
    labels = [(i, i % 2, 0) for i in range(0, 120)] + [(1, 1, 0), (999, None, None)]
    urls = ["http://WWW.example.com/en/x?q", "https://example.com/en/", "http://a.net/es/1#f", "http://a.net/de", "http://other.net/de", "no url", None, "x://b.org"]
    vectors = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(140)] + [None, [0.0] * 6, [float("nan")] * 6]
    return {
        "documents": docs,
        "labels": labels,
        "pages": [(i, url, "<p>") for i, url in enumerate(urls * 3)],
        "embeddings": [(i, vector, 0) for i, vector in enumerate(vectors)],
    }


def save(spark, folder, tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    tables = made_up_tables()
    return save(spark, str(tmp_path_factory.mktemp("corpus")), tables), tables


def by_id(df):
    found = {row[0]: row for row in df.collect()}
    assert len(found) == df.count()
    return found


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def fingerprint(text):
    own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicate_groups(spark, corpus):
    root, tables = corpus
    prints = {doc[0]: fingerprint(doc[1]) for doc in tables["documents"]}
    group = {doc_id: doc_id for doc_id in prints}
    for _ in prints:  # lower every id to the smallest one nearby until nothing changes
        lowered = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
        if lowered == group:
            break
        group = lowered
    got = by_id(jobs.near_duplicate_groups(spark, root))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_source_mix(spark, corpus):
    root, tables = corpus
    sizes, total = {d[0]: len(words(d[1])) for d in tables["documents"]}, Counter()
    for doc in tables["documents"]:
        total[doc[3]] += sizes[doc[0]]
    got, taken, target = by_id(jobs.source_mix(spark, root)), Counter(), {}
    for doc in tables["documents"]:
        row = got[doc[0]]
        assert (row.size, row.source_size) == (sizes[doc[0]], total[doc[3]]) and 0 <= row.taken <= 3 * row.size
        taken[doc[3]] += row.taken
        target[doc[3]] = row.target
    everything = sum(total.values())
    assert target == {s: pytest.approx(everything * w / 8) for s, w in (("a", 5), ("b", 2), (None, 1))}
    assert all(abs(taken[s] - target[s]) <= max(sizes.values()) for s in target)


def test_token_counts_and_packing(spark, corpus):
    root, tables = corpus
    count = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    ids = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    encode = lambda tokenizer, text: tokenizer.encode(text or "", add_special_tokens=False).ids
    counted, pieces = by_id(jobs.document_token_counts(spark, root)), defaultdict(list)
    for row in jobs.packed_pieces(spark, root).collect():
        pieces[row.doc_id].append(row)
    for doc_id, text, *_ in tables["documents"]:
        n = len(encode(count, text))
        assert tuple(counted[doc_id])[:4] == (doc_id, len((text or "").encode()), n, n > 512)
        own = [*encode(ids, text), 0]
        (piece,) = pieces[doc_id]
        assert (piece.piece, piece.start, piece.length, piece.ids_crc32) == (0, 0, len(own), crc32(struct.pack(f"<{len(own)}I", *own)))


def test_quality_scores(spark, corpus):
    root, tables = corpus
    got = by_id(jobs.document_quality_scores(spark, root))
    assert len(got) == len(tables["documents"])
    for doc_id, row in got.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    assert sum(got[i].predicted == i % 2 for i in range(120)) >= 110


def test_document_secrets(spark, corpus):
    root, tables = corpus
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = {"assign": (assign, 2, 12), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}
    got = by_id(jobs.document_secrets(spark, root))
    for doc_id, text, *_ in tables["documents"]:
        found = [
            (m.start(), number, kind, m.end())
            for number, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in pattern.finditer(text or "")
            if len(m[group]) >= least
        ]
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        counts = Counter(kind for _, _, kind, _ in found)
        assert tuple(got[doc_id])[1:5] == (*(counts[kind] for kind in kinds), hashlib.sha256(spans.encode()).hexdigest())
    assert tuple(got[15])[1:4] == (1, 1, 1)


def test_url_verdicts(spark, corpus):
    expected = [
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("example.com", "/en/", "example.com/en/", "block"),
        ("a.net", "/es/1", "net/es/", "block"),
        ("a.net", "/de", None, "block"),  # all pages of this site that have a rule are blocked
        ("other.net", "/de", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("b.org", "", None, "allow"),
    ]
    got = by_id(jobs.url_verdicts(spark, corpus[0]))
    assert [tuple(got[i])[1:5] for i in range(24)] == expected * 3


def test_embedding_neighbours(spark, corpus):
    root, tables = corpus
    vectors = np.array([v for _, v, _ in tables["embeddings"][:140]], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    got = sorted(jobs.embedding_neighbours(spark, root).select("query_id", "rank", "vec_id", "score").collect())
    expected = []
    for query in (0, 50, 100):
        scores = vectors @ vectors[query]
        scores[query] = -2
        nearest = np.argsort(-scores)[:5]
        expected += [(query, rank, vec_id, pytest.approx(scores[vec_id])) for rank, vec_id in enumerate(nearest.tolist(), 1)]
    assert [tuple(r) for r in got] == expected


def test_pipeline_stages(spark, corpus):
    root, tables = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good = corpus_pipeline.good_documents(spark, docs, root)
    assert good.columns == docs.columns
    assert sum(r.doc_id % 2 for r in good.where("doc_id < 120").collect()) >= 55 and good.where("doc_id < 120").count() <= 65

    one_each = corpus_pipeline.distinct_documents(spark, docs, root)
    groups = jobs.near_duplicate_groups(spark, root).select("component_id").distinct()
    assert one_each.columns == docs.columns and one_each.count() == groups.count()

    clean = {r.doc_id: r for r in corpus_pipeline.without_secrets(spark, docs, root).collect()}
    for doc_id, text, *_ in tables["documents"]:
        assert clean[doc_id].text == text or doc_id == 15
    assert "hunter2" not in clean[15].text and "AKIA" not in clean[15].text and clean[15].n_chars == len(clean[15].text)

    mixed = corpus_pipeline.mixed_documents(spark, docs, root)
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    plan = {r.doc_id: r.copies for r in jobs.source_mix(spark, root).collect() if r.copies}
    assert mixed.columns == docs.columns and copies == plan

    packed = corpus_pipeline.run(spark, root)
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() > 0 and fill.where("n <> end OR n > 2048").count() == 0


JOBS = [
    jobs.near_duplicate_groups, jobs.source_mix, jobs.document_token_counts, jobs.document_quality_rules, jobs.repeated_passages,
    jobs.packed_pieces, jobs.url_verdicts, jobs.document_quality_scores, jobs.document_secrets, jobs.embedding_neighbours,
    jobs.dataset_manifest, jobs.middle_filling_texts, jobs.document_likelihoods, corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return save(spark, str(tmp_path_factory.mktemp("nothing")), {})


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, nothing, job):
    assert job(spark, nothing).collect() == []
