"""Runnable corpus jobs: each takes ``(spark, root)``, reads its table below ``root`` and returns the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.credentials import learn_formats, secret_spans
from casebook.llm.fill_in_middle import fill_in_middle, restored
from casebook.llm.language_model import fit_language_model, text_scores
from casebook.llm.manifest import folded, leaf_digest, merkle_manifest, proof_digests
from casebook.llm.mixing import mix_plan, with_copies
from casebook.llm.neighbours import nearest_neighbours
from casebook.llm.packing import pack, token_pieces
from casebook.llm.passages import shared_passages
from casebook.llm.quality_model import AdditiveModel, fit_quality, quality_score
from casebook.llm.quality_rules import quality_rules
from casebook.llm.simhash import near_duplicates
from casebook.llm.token_counts import token_counts
from casebook.llm.url_filter import UrlRule, filter_urls
from casebook.llm.words import word_count

#: Sites known to be wanted or unwanted.
URL_RULES = (
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = near_duplicates(read(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    docs = read(spark, root, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_copies(sized, mix_plan(docs)).select(
        "doc.doc_id",
        "doc.size",
        "plan.source_size",
        "plan.target",
        (F.col("doc.size") * F.col("copies")).alias("taken"),
        "doc.source",
        "copies",
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(read(spark, root, "documents"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and the verdict of the threshold table."""
    return quality_rules(read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return shared_passages(read(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in training sequences, with a checksum of its token ids."""
    pieces = token_pieces(read(spark, root, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the URL filter on every page."""
    return filter_urls(read(spark, root, "pages"), URL_RULES)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of all ids whose labels the quality model never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def corpus_quality_model(spark: SparkSession, docs: DataFrame, root: str) -> AdditiveModel:
    """The quality model of a corpus, fitted on the labels that are not held out."""
    return fit_quality(docs, read(spark, root, "labels").where(~held_out()))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and predicted label of every document."""
    docs = read(spark, root, "documents")
    model = corpus_quality_model(spark, docs, root)
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, their digest, and all spans."""
    docs = read(spark, root, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text"), learn_formats(docs)).alias("found"))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("found", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows by cosine of every fiftieth embedding."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle manifest of all documents, and a trial of it: every seventh proof gets a row with a changed length."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = leaf_digest(*(F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields))
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, changed)
    manifest = merkle_manifest(read(spark, root, "documents"), fields, "lang", "doc_id", extra={"tampered": tampered})
    found = manifest.withColumn("folded_root", folded(F.coalesce("tampered", "leaf"), F.col("steps")))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(proof_digests(F.col("steps")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def middle_filling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of every document rearranged for fill-in-the-middle training."""
    moved = fill_in_middle(read(spark, root, "documents"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is by a language model that four fifths of the documents train."""
    docs = read(spark, root, "documents")
    aside = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = fit_language_model(docs.where(~aside))
    scored = docs.select("doc_id", aside.alias("held_out"), text_scores(model, F.col("text")).alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        "found.n_tokens",
        "found.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "found.base_score",
        "found.score",
    )
