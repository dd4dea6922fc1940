"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.batches import limit_batches
from casebook.llm.encoding import encoder, parts, tokenizer_path

#: UTF-8 bytes of text that are encoded together.
BATCH_BYTES = 4 << 20


def balanced_batches(sizes: list[int], most: int = BATCH_BYTES) -> Iterator[slice]:
    """Runs of neighbouring texts with about ``most`` bytes each, one text at least."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def token_counts(
    docs: DataFrame, path: str | None = None, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of every text by the ``tokenizers`` file at ``path``.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens), one row per input row.  A null text counts as
    empty.  No special tokens are added; ones that stand in a text count as one
    token each.
    """
    limit_batches(docs.sparkSession)
    path = path or tokenizer_path("byte_bpe_50k.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            texts, sizes = batch.column("text"), batch.column("n_bytes").to_pylist()
            counts: list[int] = []
            for part in balanced_batches(sizes):
                whole = texts[part.start : part.stop].to_pylist()
                cut = [list(parts(text)) for text in whole]
                lengths = iter(encode.lengths([piece for pieces in cut for piece in pieces]))
                counts += [sum(next(lengths) for _ in pieces) for pieces in cut]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    given = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = given.schema["id"].dataType.simpleString()
    counted = given.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
