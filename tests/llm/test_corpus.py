"""Corpus operators against brute-force versions, on small tables built here.

All texts, credentials and URLs below are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casebook.llm.automata import FormatAutomaton
from casebook.llm.credentials import KINDS, find_secrets, learn_formats, redact_secrets
from casebook.llm.encoding import StretchEncoder, encoder, parts, tokenizer_path
from casebook.llm import neighbours
from casebook.llm.mixing import mix_plan, with_copies
from casebook.llm.neighbours import nearest_neighbours
from casebook.llm.packing import pack, plan_sequences, token_pieces
from casebook.llm.passages import _meetings, _rare_seeds, shared_passages
from casebook.llm.quality_model import fit_quality, quality_score
from casebook.llm.quality_rules import quality_rules
from casebook.llm.simhash import fingerprint_links, keep_one, near_duplicates, simhash
from casebook.llm.token_counts import token_counts
from casebook.llm.url_filter import UrlRule, filter_urls

WORDS = [a + b for a, b in itertools.product(["ta", "ri", "mo", "ke", "su", "the", "of"], ["", "n", "lo", "ver", "st"])]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, sources=None):
    """Documents with clashing extra columns; ids follow the order of ``texts``."""
    rows = [(i, t, (sources or ["s"] * len(texts))[i], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, bits int")


ODD = [None, "", " \n\t ", "one", "one two", "ÄÖ é x", "a  b\n\n\nc ", "x" * 5000, "same text", "same text", "<|endoftext|> a", "\x01 b"]


def components(values, max_bits):
    root = list(range(len(values)))
    for i, j in itertools.combinations(range(len(values)), 2):
        if bin((values[i] ^ values[j]) & (2**64 - 1)).count("1") <= max_bits:
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    base = prose(rng, 300)
    texts = ODD + [base, base.replace(" ", "  ", 1)] + [base + " " + prose(rng, k) for k in (1, 2, 4)] + [prose(rng, 80) for _ in range(15)]
    got = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["bits"] for r in got] == [simhash(t) for t in texts]
    assert [r["component_id"] for r in got] == components([r["bits"] for r in got], 3)
    left = keep_one(documents(spark, texts), near_duplicates(documents(spark, texts)))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({r["component_id"] for r in got})
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("node_rows", [5, 50_000])
def test_fingerprint_links_connect_what_is_close(spark, node_rows):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(12)}
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits long"), 3, node_rows).collect()
    place = {v: i for i, v in enumerate(signed)}
    root = list(range(len(signed)))
    for a, b in links:
        assert bin((a ^ b) & (2**64 - 1)).count("1") <= 64
        x, y = root[place[a]], root[place[b]]
        root = [min(x, y) if r in (x, y) else r for r in root]
    assert root == components(signed, 3)


def test_mix_follows_weights_and_caps(spark):
    rng = random.Random(3)
    sizes = {"a": 40, "b": 400, "c": 300, None: 100}
    texts, sources = zip(*[(prose(rng, rng.randint(1, 9)), s) for s, n in sizes.items() for _ in range(n)])
    docs = documents(spark, [*texts, None], [*sources, "d"])
    rows = with_copies(docs, mix_plan(docs)).select("doc.source", "doc.text", "plan.source_size", "plan.target", "copies").collect()
    total = sum(len((r["text"] or "").split()) for r in rows)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["copies"] * len((r["text"] or "").split())
    assert len(rows) == len(texts) + 1 and max(r["copies"] for r in rows) <= 3
    assert targets["a"][1] == 3 * targets["a"][0] and targets["d"] == (0, 0.0)
    assert sum(t for _, t in targets.values()) == pytest.approx(total)
    assert targets["b"][1] / targets["c"][1] == pytest.approx(2 / 1)
    assert all(abs(taken[s] - target) <= 1 for s, (_, target) in targets.items())
    assert mix_plan(docs.limit(0)).count() == 0


def test_tokens_match_the_library(spark):
    rng = random.Random(4)
    texts = ODD + [prose(rng, 40) + "\n" + prose(rng, 3).upper() + "  end \n\n", "it's 3.5% 'll\n\tx  y"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library = Tokenizer.from_file(tokenizer_path(name))
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
        got = encoder(tokenizer_path(name)).encode([t or "" for t in texts])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == expected
    counted = token_counts(documents(spark, texts), limit=10).orderBy("doc_id").collect()
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    assert [r["n_tokens"] for r in counted] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r["n_bytes"] for r in counted] == [len((t or "").encode()) for t in texts]
    long = "\n".join(prose(rng, 30) for _ in range(20))
    cut = list(parts(long, 200))
    assert len(cut) > 5 and "".join(cut) == long
    assert sum(encoder(tokenizer_path("byte_bpe_50k.json")).lengths(cut)) == len(library.encode(long).ids)


def test_pieces_pack_without_gaps_or_loss(spark):
    rng = random.Random(5)
    texts = ODD + [prose(rng, rng.randint(1, 90)) for _ in range(60)]
    pieces = token_pieces(documents(spark, texts), sequence_tokens=64)
    placed = pack(pieces, 64).toPandas()
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for doc, own in placed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == library.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert (own["length"][:-1] == 64).all()
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 64
    gaps: list[int] = []
    for length in sorted(placed["length"], reverse=True):  # first fit, longest first
        at = next((i for i, gap in enumerate(gaps) if gap >= length), len(gaps))
        gaps[at:at + 1] = [(gaps[at] if at < len(gaps) else 64) - length]
    assert placed["sequence_id"].nunique() <= len(gaps)


def test_two_pieces_replace_the_smallest():
    # 6 + 3 leaves a gap of 1; 2 + 2 fill the place of the 3 exactly
    first, sequence, offset = plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(zip(sequence.tolist(), offset.tolist())) == [(0, 0), (0, 6), (0, 8), (1, 0)]


def test_quality_rules_match_plain_python(spark):
    rng = random.Random(6)
    repeated = prose(rng, 60)
    texts = ODD + [repeated + "\n" + repeated, prose(rng, 70), "a b c a b c a b\na b c a b c a b\n", "### $$ " * 40, prose(rng, 49)]
    for row in quality_rules(documents(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_shared_passages_are_found_with_small_changes(spark):
    rng = random.Random(7)
    passage = [f"{rng.choice(WORDS)}{i}" for i in range(80)]
    changed = list(passage)
    changed[40] = "other"
    unique = lambda n, tag: " ".join(f"{tag}{i}" for i in range(n))
    texts = [f"{unique(30, 'a')} {' '.join(passage)}", unique(200, "b"), f"{' '.join(changed)} {unique(9, 'c')}", " ".join(passage[:30]), None, ""]
    found = shared_passages(documents(spark, texts)).collect()
    assert [(r["doc_id"], r["start"], r["end"], r["other_id"], r["other_start"], r["other_end"]) for r in found] == [(2, 0, 80, 0, 30, 110)]
    assert found[0]["similarity"] == pytest.approx(79 / 80)


def test_one_text_of_a_group_stays_whatever_the_ids(spark):
    rng = random.Random(12)
    a, b, c, d = (prose(rng, 90) for _ in range(4))
    rows = [(1, a, "x"), (1, b, "x"), (2, a, "x"), (None, c, "x"), (None, c, "y"), (None, d, "x"), (3, d, "x"), (4, None, "x"), (5, None, "x"), (6, b, "x"), (6, b, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    left = keep_one(docs, near_duplicates(docs))
    assert left.columns == docs.columns
    assert sorted((r[:2] for r in left.collect()), key=repr) == sorted([(1, a), (1, b), (None, c), (3, d), (4, None)], key=repr)
    assert keep_one(docs.limit(0), near_duplicates(docs.limit(0))).collect() == []


def test_marks_after_a_dotted_capital_i(spark):
    texts = ["aİ. b", "x İ< y", "aİ.", "b aİ, aİ!", "İ"]
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = [np.frombuffer(ids, np.uint32).tolist() for ids in encoder(path).encode(texts)]
    assert got == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_the_encoder_forgets_few_stretches_at_once(monkeypatch):
    monkeypatch.setattr("casebook.llm.encoding.REMEMBERED", 100)
    path = tokenizer_path("word_bpe_49k.json")
    encode, library = StretchEncoder(path), Tokenizer.from_file(path)
    for text in (" ".join(f"w{i}" for i in range(120)), "a", "b"):
        assert np.frombuffer(encode.encode([text])[0], np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
    assert 90 <= len(encode._known) <= 100


def test_a_loose_chain_does_not_hide_a_passage(spark):
    words = [f"w{i}" for i in range(170)]
    loose = [w if i % 27 < 12 else f"z{i}" for i, w in enumerate(words)]
    texts = [" ".join(loose), " ".join(words[54:114]), " ".join(words)]
    found = {(r["doc_id"], r["start"], r["end"], r["other_id"]) for r in shared_passages(documents(spark, texts)).collect()}
    assert found == {(1, 0, 60, 2), (2, 54, 114, 1)}


def test_a_passage_is_found_though_other_documents_quote_pieces_of_it(spark):
    words = [f"w{i}" for i in range(60)]
    quotes = [" ".join(words[i : i + 15]) for i in range(0, 56, 11)]
    passage = " ".join(words)
    found = shared_passages(documents(spark, [*quotes, f"b {passage}", f"c c {passage}", *quotes])).collect()
    assert [(r["doc_id"], r["start"], r["end"], r["other_id"], r["other_start"], r["other_end"]) for r in found] == [(7, 2, 62, 6, 1, 61)]


def test_a_changed_passage_is_found_though_other_documents_quote_pieces_of_it(spark):
    words = [f"w{i}" for i in range(64)]
    changed = [f"z{i}" if i % 8 == 7 else w for i, w in enumerate(words)]
    quotes = [" ".join(words[i : i + 7]) for i in range(0, 64, 8)]
    texts = [*(f"q{i} {q}" for i, q in enumerate(quotes)), " ".join(words), " ".join(changed), *(f"r{i} {q}" for i, q in enumerate(quotes))]
    found = shared_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["other_id"]) for r in found} == {(9, 8)}


def test_a_changed_passage_is_found_though_its_copies_share_other_seeds_with_other_documents(spark):
    words = [f"w{i}" for i in range(64)]
    changed = [f"z{i}" if i % 8 == 7 else w for i, w in enumerate(words)]
    quotes = [" ".join(words[i : i + 12]) for i in range(0, 64, 8)]
    texts = [*(f"q{i} {q}" for i, q in enumerate(quotes)), " ".join(words), " ".join(changed), *(f"r{i} {q}" for i, q in enumerate(quotes))]
    found = shared_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["other_id"]) for r in found} == {(9, 8)}


def test_a_line_of_many_documents_brings_few_of_them_together():
    """A changed passage in two documents, and a line that they and 500 others hold."""
    passage, line = np.arange(0, 60), np.arange(60, 70)
    doc = np.concatenate([np.full(70, 1), np.full(70, 2), np.repeat(np.arange(3, 503), 10)])
    at = np.concatenate([passage, line, passage, line, np.tile(np.arange(10), 500)])
    first_at = np.concatenate([passage, line, passage, line, np.tile(line, 500)])
    holders = np.where(first_at < 60, 4, 502)
    places = np.stack([doc, at, np.zeros(len(doc), int), first_at * 9, np.full(len(doc), 999), first_at * 9, holders])
    rare = _rare_seeds(places, 50)
    assert set(rare[1]) == {1, 2}
    rare[2] = 1
    assert np.concatenate(list(_meetings(rare)), axis=1).T.tolist() == [[2, 1]]


def test_every_copy_of_a_passage_in_a_text_is_found(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    twice = f"{passage} between them {passage}"
    spans = lambda texts: {(r["doc_id"], r["start"], r["end"]) for r in shared_passages(documents(spark, texts)).collect()}
    assert spans([passage, twice]) == {(1, 0, 60), (1, 62, 122)}
    assert spans([twice, passage]) == {(0, 62, 122), (1, 0, 60)}


@pytest.mark.parametrize("step", [6, 7, 8])
def test_passages_with_evenly_spread_changes_are_found(spark, step):
    texts = []
    for n in range(20):
        words = [f"w{n}x{i}" for i in range(60)]
        texts += [" ".join(words), " ".join(f"z{n}x{i}" if i % step == step - 1 else w for i, w in enumerate(words))]
    found = shared_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["other_id"]) for r in found} == {(2 * n + 1, 2 * n) for n in range(20)}


def test_url_rules_and_mined_combinations(spark):
    rules = (UrlRule("allow", "com/"), UrlRule("block", "shop.com/ads/"), UrlRule("block", "net/fr/"))
    urls = [f"http://bad.net/fr/{i}" for i in range(20)] + [f"https://good.org/fr/{i}" for i in range(20)]
    urls += ["http://bad.net/de/1", "HTTP://X.Shop.COM/ads/1?q", "http://notshop.com/ads/", "http://shop.com", None, "nothing", urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert got[0] == got[46] == ("bad.net", "/fr/0", "net/fr/", "block")
    assert got[20] == ("good.org", "/fr/0", None, "allow")
    assert got[40] == ("bad.net", "/de/1", None, "block")
    assert got[41] == ("x.shop.com", "/ads/1", "shop.com/ads/", "block")
    assert got[42][2:] == ("com/", "allow") and got[43] == ("shop.com", "", None, "allow")
    assert got[44] == got[45] == ("", "", None, "allow")


def test_mined_combinations_decide_hosts_that_rules_mostly_block(spark):
    rules = (UrlRule("block", "net/fr/"), UrlRule("allow", "com/"))
    urls = [f"http://bad.net/fr/{i}" for i in range(10)] + [f"http://bad.net/de/{i}" for i in range(30)]
    urls += [f"http://good.org/fr/{i}" for i in range(5)] + ["http://fine.com/fr/1", "http://other.net/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in filter_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == ["block"] * 40 + ["allow"] * 7


def test_sites_are_not_blocked_for_their_top_level_domain(spark):
    """All .net sites have blocked French pages, so that says nothing of any one of them; spam.org is the only one of .org."""
    rules = (UrlRule("block", "net/fr/"), UrlRule("block", "spam.org/fr/"), UrlRule("allow", "fine.org/"))
    urls = [f"http://site{chr(97 + i)}.net/{lang}/{n}" for i in range(12) for lang in ("fr", "de") for n in range(3)]
    urls += [f"http://{site}.org/{lang}/{n}" for site in ("spam", "fine") for lang in ("fr", "de") for n in range(3)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = {urls[r["page_id"]].rsplit("/", 1)[0] for r in filter_urls(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == {f"http://site{chr(97 + i)}.net/fr" for i in range(12)} | {"http://spam.org/fr", "http://spam.org/de"}


def test_quality_model_holds_on_unseen_documents(spark):
    rng = random.Random(8)
    noisy = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["##", "$$"]) for _ in range(n))
    texts = [prose(rng, 60) if i % 3 else noisy(60) for i in range(240)]
    docs = documents(spark, [*texts, None])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(None, 1), (200, None)], "doc_id long, quality int")
    scored = docs.select("doc_id", quality_score(fit_quality(docs, labels), F.col("text")).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scored[120:240]) >= 115
    assert all(0 <= r["score"] <= 1 for r in scored)
    unfitted = fit_quality(docs, labels.limit(0))
    assert docs.select(quality_score(unfitted, F.col("text"))).first()[0] == 0.5


def test_secrets_and_their_format(spark):
    rng = random.Random(9)
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(16))
    texts = [f"use {key()} now" for _ in range(60)] + ["Token: 'abcdefghijkl' x", "secret=short", None, ""]
    formats = learn_formats(documents(spark, texts))
    other = "BMZC" + key()[4:]
    spans = find_secrets(f"api_key = abcdefghijkl0 and {other} in plainlowercasewords12", formats)
    assert [KINDS[s.kind] for s in spans][:2] == ["assign", "format"]
    text = spark.createDataFrame([(f"a {other} b",), (None,)], "text string")
    assert [r[0] for r in text.select(redact_secrets(F.col("text"), formats)).collect()] == ["a [secret] b", None]
    assert learn_formats(documents(spark, texts).limit(0)) == []


def test_secrets_beside_marks_and_around_known_ones(spark):
    # all credentials here are made up for the test
    rng = random.Random(11)
    key = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(n))
    access = learn_formats(documents(spark, [f"use AKIA{key(16)} now" for _ in range(60)]))
    other = f"BMZC{key(16)}"
    for text in (f"ACCESS_KEY={other}", f"it is {other}.", f"a/{other}/b", other):
        assert [text[s.start : s.end] for s in find_secrets(text, access)] == [other]
    assigned = learn_formats(documents(spark, [f"token={key(8)}{rng.getrandbits(80):020x}{key(8)}" for _ in range(60)]))
    longer = f"{key(8)}0123456789abcdef0123{key(8)}"
    text = spark.createDataFrame([(f"a {longer} b",)], "text string")
    assert text.select(redact_secrets(F.col("text"), assigned)).first()[0] == "a [secret] b"


def test_automaton_prefers_strings_like_its_examples():
    automaton = FormatAutomaton(["ab" * n for n in range(1, 9)] * 5)
    assert automaton.likelihood("abab") > float("-inf") == automaton.likelihood("ba")
    assert automaton.states < 16


def test_parallel_vectors_tie_and_the_smallest_ids_win(spark):
    rng = np.random.default_rng(2)
    one = rng.normal(size=8)
    rows = [(i, (one * (i % 7 + 1)).tolist()) for i in range(60)] + [(i, rng.normal(size=8).tolist()) for i in range(60, 90)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") == 50).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [0, 1, 2, 3, 4] and all(r["score"] == pytest.approx(1) for r in got)
    assert nearest_neighbours(table.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("cell_points", [10_000, 60])
def test_neighbours_match_brute_force(spark, monkeypatch, cell_points):
    monkeypatch.setattr(neighbours, "CELL_POINTS", cell_points)
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(600, 16)).astype("float32")
    vectors[300:420] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, []), (1100, [0.0] * 16), (1150, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    wide = vectors.astype(float)
    units = wide / np.linalg.norm(wide, axis=1)[:, None]
    hits = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        cosines = units @ units[query]
        cosines[300:420] = cosines[0]
        cosines[query] = -2
        best = np.lexsort((np.arange(600), -cosines))[:5]
        assert len(found) == 5 and np.allclose(found["score"], cosines[found["vec_id"]])
        hits += len(set(best) & set(found["vec_id"]))
    assert got["query_id"].nunique() == 12 and hits >= 0.9 * 60
    assert got[got["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == [300, 301, 302, 303, 304]
