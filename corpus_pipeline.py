"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet in the shared folder and gives the next
stage the rows read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.credentials import learn_formats, redact_secrets
from casebook.llm.jobs import corpus_quality_model
from casebook.llm.mixing import mix_plan, with_copies
from casebook.llm.packing import pack, token_pieces
from casebook.llm.quality_model import quality_score
from casebook.llm.simhash import keep_one, near_duplicates
from casebook.sources.sinks import stored


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, fitted on the corpus's labels, takes for good."""
    model = corpus_quality_model(spark, docs, root)
    return docs.where(quality_score(model, F.col("text")) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one(docs, near_duplicates(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and their length counted anew."""
    text = redact_secrets(F.col("text"), learn_formats(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of a weighted mix of sources; one taken several times has as many rows."""
    taken = with_copies(docs, mix_plan(docs)).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document piece, and its place in the training sequences."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("secret scan", without_secrets),
    ("source mix", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
