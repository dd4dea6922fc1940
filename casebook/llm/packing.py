"""Packing tokenised documents into sequences of fixed length by best-two-fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.batches import limit_batches
from casebook.llm.encoding import encoder, tokenizer_path
from casebook.sources.sinks import stored
from casebook.llm.token_counts import balanced_batches

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces of one length are numbered in groups of about this size.
GROUP_PIECES = 100_000
#: Documents whose pieces are returned to Spark at a time.
OUTPUT_BYTES = 1 << 18


def token_pieces(
    docs: DataFrame,
    path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and cut those longer than a sequence.

    Returns the id, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  A
    null or empty text gives one piece with the end id alone.
    """
    limit_batches(docs.sparkSession)
    path = path or tokenizer_path("word_bpe_49k.json")
    end = np.array([end_id], dtype="<u4").tobytes()
    width = 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            keys, texts = batch.column("id"), batch.column("text")
            for run in balanced_batches(batch.column("n_bytes").to_pylist(), OUTPUT_BYTES):
                encoded = [ids + end for ids in encode.encode(texts[run.start : run.stop].to_pylist())]
                places = [(i, at) for i, ids in enumerate(encoded, run.start) for at in range(0, len(ids), width)]
                rows, starts = (np.array(column, np.int64) for column in zip(*places))
                pieces = [encoded[i - run.start][at : at + width] for i, at in places]
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(rows)),
                        pa.array((starts // width).astype(np.int32)),
                        pa.array(starts // 4),
                        pa.array([len(p) // 4 for p in pieces], pa.int64()),
                        pa.array(pieces, pa.binary()),
                    ],
                    ["id", "piece", "start", "length", "ids"],
                )

    text = F.coalesce(F.col(text_col), F.lit(""))
    given = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).alias("n_bytes"))
    kind = given.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids binary"
    return given.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset`` to the columns of ``pieces``.

    Only the column ``length`` (1 to ``sequence_tokens``) decides.  Pieces of
    one length are interchangeable, so the plan is made on the number of pieces
    per length, which has at most ``sequence_tokens`` entries at any input size.
    Sequences are filled without gaps from offset 0.
    """
    pieces = stored(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = plan_sequences(counts, sequence_tokens)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        first, sequence, offset = slots
        at = np.searchsorted(first, length.to_numpy() * SPAN + rank.to_numpy(), side="right") - 1
        within = length.to_numpy() * SPAN + rank.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + within, "offset": offset[at]})

    placed = _ranked(pieces, sum(counts.values())).withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


#: More pieces of one length than this can't be told apart in a slot's key.
SPAN = 1 << 48


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0 in ``rank``, group by group."""
    content = [F.col(f"`{c}`") for c in pieces.columns]
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(*content), F.lit(total // GROUP_PIECES + 16)))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")
    starts = grouped.groupBy("length", "group").count().withColumn("before", before).drop("count")
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy(*content)) - 1
    return (
        grouped.withColumn("within", within)
        .join(starts, ["length", "group"])
        .withColumn("rank", F.col("before") + F.col("within"))
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-two-fit on the number of pieces per length.

    A sequence is filled greedily with the longest piece that still fits.  Then
    its smallest piece gives way to the two unpacked pieces that fill the gap
    it leaves most tightly, if they fill it better.  The same sequence is made
    as often as the pieces last, so the steps depend on the number of lengths,
    not on that of pieces.

    Returns slots sorted by their first piece: ``length * SPAN + rank`` of that
    piece, its sequence, and its offset; the next pieces of the slot go to the
    next sequences.
    """
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    used = np.zeros_like(left)
    slots = []
    sequence = 0
    while left.any():
        chosen = _two_for_smallest(left, _fill(left, capacity), capacity)
        lengths, needed = np.unique(chosen, return_counts=True)
        times = int((left[lengths] // needed).min())
        offset = 0
        for length in chosen:
            slots.append((length * SPAN + int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        left[lengths] -= times * needed
        sequence += times
    first, sequences, offsets = np.array(sorted(slots), np.int64).reshape(-1, 3).T
    return first, sequences, offsets


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    chosen: list[int] = []
    gap = capacity
    free = left.copy()
    while (fitting := np.flatnonzero(free[: gap + 1])).size:
        longest = int(fitting[-1])
        chosen.append(longest)
        free[longest] -= 1
        gap -= longest
    return chosen


def _two_for_smallest(left: np.ndarray, chosen: list[int], capacity: int) -> list[int]:
    smallest = min(chosen)
    gap = capacity - sum(chosen) + smallest
    free = left.copy()
    np.subtract.at(free, chosen, 1)
    lengths = np.flatnonzero(free[:gap])
    if gap == smallest or not lengths.size:
        return chosen
    # For each first piece, the longest second one that fits beside it.
    at = np.searchsorted(lengths, gap - lengths, side="right") - 1
    single = (at >= 0) & (lengths[at] == lengths) & (free[lengths] < 2)
    at = np.where(single, at - 1, at)
    both = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(both.argmax())
    if both[best] <= smallest:
        return chosen
    rest = list(chosen)
    rest.remove(smallest)
    return [*rest, int(lengths[best]), int(lengths[at[best]])]
