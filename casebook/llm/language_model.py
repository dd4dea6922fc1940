"""An n-gram language model: interpolated Kneser-Ney smoothing with three discounts per order.

The model is counted in Spark and stored as sorted arrays that the workers map,
so neither counting nor scoring holds it in memory:

1. Tasks count the words of their texts.  Each word is known by its hash; its
   number is its place among all hashes.
2. Tasks count the n-grams of their texts, as word numbers.  These counts are
   dealt out by the n-gram's key, added up, and stored part by part.
3. What a stored part says about shorter n-grams (how many different words come
   before one, which counts follow it) is added up and stored the same way,
   down to single words.

Rows between these steps hold arrays: all n-grams that a task has for a part.
The highest order uses plain counts, every lower one the number of different
words that an n-gram follows.  Each text starts with as many start marks as a
context has words, and ends with an end mark, which is scored like a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.batches import limit_batches
from casebook.llm.sorted_arrays import SortedArrays, shared_folder, slices
from casebook.llm.token_counts import balanced_batches
from casebook.sources.sinks import stored

#: Words of an n-gram.
ORDER = 2
#: The end mark's hash; it holds white space, which no word does.
END = np.uint64(xxhash.xxh64_intdigest(b" end")).view(np.int64)
#: Numbers of the start mark and of words that the model lacks.
START, UNKNOWN = -2, -1
#: Tokens that a task counts before it sends the counts on, and n-grams for which one part is enough.
COUNTED_TOKENS = 2 << 20
PART_GRAMS = 4 << 20
#: Discounts for counts of 1, 2 and more where a corpus is too small to estimate them.
SMALL_CORPUS = (0.5, 1.0, 1.5)
#: What is added up per n-gram: its count, the sum of the counts that follow it, and how many of them are 1, 2 and more.
SUMS = ("count", "total", "ones", "twos", "more")


class LanguageModel(NamedTuple):
    """Stored counts, and what holds for the whole model."""

    order: int
    words: SortedArrays  # by hash; uses
    firsts: np.ndarray  # number of each part's first word
    grams: dict[int, SortedArrays]  # by order; count, total and rest: the share of what follows that the lower order gets
    discounts: dict[int, tuple[float, ...]]  # by order, for counts from 0 to 3 and more
    tokens: int
    follows: int  # sum of all counts of single words
    rest: float  # share of single words that all words share evenly

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word and how often the training texts use it."""
        places, uses = self.words.get(hashes)
        return np.where(places < 0, UNKNOWN, self.firsts[self.words.part(hashes)] + places), uses


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, A-Z lower-cased, and the end mark."""
    words = text.encode().lower().split()
    hashes = np.fromiter(chain(map(xxhash.xxh64_intdigest, words), repeat(0, 1)), np.uint64, len(words) + 1).view(np.int64)
    hashes[-1] = END
    return hashes


def gram_key(words: list[np.ndarray]) -> np.ndarray:
    """A well-mixed hash of n-grams, given as the numbers of their words place by place."""
    key = np.zeros(len(words[0]), np.uint64)
    for word in words:
        key = (key ^ word.astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return (key * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def aligned(numbers: np.ndarray, sizes: np.ndarray, order: int) -> list[np.ndarray]:
    """For every token of all texts, the n-gram that ends with it, place by place."""
    texts = np.repeat(np.arange(1, len(sizes) + 1), sizes)
    tokens = np.arange(len(numbers)) + texts * (order - 1)
    padded = np.full(len(numbers) + len(sizes) * (order - 1), START, np.int64)
    padded[tokens] = numbers
    return [padded[tokens - back] for back in range(order - 1, -1, -1)]


def _added(keys: np.ndarray, words: list[np.ndarray], sums: list[np.ndarray]) -> tuple[np.ndarray, list, list]:
    """One entry per key, in ascending order, with the sums of its entries."""
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1))
    return (
        keys[order[firsts]],
        [word[order[firsts]] for word in words],
        [np.add.reduceat(values[order], firsts) if len(firsts) else values for values in sums],
    )


def _dealt(table: SortedArrays, keys: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows of arrays, one for each part that ``keys``, which ascend, fall into."""
    runs = list(slices(table.part(keys)))
    ends = pa.array([0, *(run.stop for _, run in runs)], pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in columns.values()]
    parts = pa.array([part for part, _ in runs], pa.int64())
    for start in range(0, len(runs), 64):
        yield pa.RecordBatch.from_arrays([parts, *lists], ["part", *columns]).slice(start, 64)


def _per_chunk(count: Callable[[list[np.ndarray]], Iterator[pa.RecordBatch]]) -> Callable:
    """Apply ``count`` to the word hashes of many texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0
        for batch in batches:
            for text in batch.column("text"):
                held.append(word_hashes(text.as_py()))
                tokens += len(held[-1])
                if tokens > COUNTED_TOKENS:
                    yield from count(held)
                    held, tokens = [], 0
        if held:
            yield from count(held)

    return run


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy()


def _store_words(texts: DataFrame, table: SortedArrays) -> tuple[np.ndarray, int]:
    """Store all words with their uses; the number of each part's first word and after the last, and all uses."""

    def count(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes, uses = np.unique(np.concatenate(held), return_counts=True)
        return _dealt(table, hashes, {"word": hashes, "uses": uses})

    def store(key: tuple, rows: pa.Table) -> pa.Table:
        hashes, _, (uses,) = _added(_flat(rows, "word"), [], [_flat(rows, "uses")])
        table.write(key[0].as_py(), hashes, uses)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "words": [len(hashes)], "uses": [int(uses.sum())]})

    counted = texts.mapInArrow(_per_chunk(count), "part long, word array<long>, uses array<long>")
    found = counted.groupBy("part").applyInArrow(store, "part long, words long, uses long").collect()
    sizes = np.zeros(1 << table.bits, np.int64)
    for row in found:
        sizes[row["part"]] = row["words"]
    return np.concatenate([[0], np.cumsum(sizes)]), sum(row["uses"] for row in found)


def _discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, ...]:
    """Discounts for counts of 0, 1, 2 and more, from the number of n-grams with counts 1 to 4."""
    if min(ones, twos, threes, fours) > 0:
        share = ones / (ones + 2 * twos)
        found = (1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes)
        if all(0 < d <= n for n, d in enumerate(found, 1)):
            return (0.0, *found)
    return (0.0, *SMALL_CORPUS)


def _count_grams(texts: DataFrame, model: LanguageModel, table: SortedArrays) -> DataFrame:
    """Count the n-grams of all texts, in part."""
    names = [f"w{i}" for i in range(1, model.order + 1)]
    small = model.firsts[-1] < 2**31

    def count(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        numbers, _ = model.numbers(np.concatenate(held))
        words = aligned(numbers, np.array([len(text) for text in held]), model.order)
        keys, words, (counts,) = _added(gram_key(words), words, [np.ones(len(numbers), np.int32)])
        columns = {name: word.astype(np.int32) if small else word for name, word in zip(names, words)}
        return _dealt(table, keys, columns | {"count": counts.astype(np.int32)})

    kind = "array<int>" if small else "array<long>"
    return texts.mapInArrow(_per_chunk(count), ", ".join(["part long", *(f"{w} {kind}" for w in names), "count array<int>"]))


def _store_grams(
    rows: DataFrame, order: int, table: SortedArrays, shorter: SortedArrays | None, above: tuple[float, ...]
) -> DataFrame:
    """Add up and store the n-grams of one order; returns what they say about those one word shorter.

    ``above`` are the discounts of the order above.  Every part also has a row
    with its number of n-grams with counts 1, 2, 3, 4 and more (``seen``) and
    the sum of all counts.
    """
    names = [f"w{i}" for i in range(1, order + 1)]
    columns = ["part", *names[:-1], *SUMS, "seen"]
    schema = pa.schema([(c, pa.int64() if c == "part" else pa.list_(pa.int64())) for c in columns] + [("sum", pa.int64())])

    def about_shorter(words: list[np.ndarray], count: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Each n-gram is one more word before its end, and one more count after its start."""
        none = np.zeros(len(count), np.int64)
        end = [np.minimum(count, 1), none, none, none, none]
        start = [none, count, *((np.minimum(count, 3) == n).astype(np.int64) for n in (1, 2, 3))]
        halves = [np.concatenate(pair) for pair in zip(words[1:], words[:-1])]
        keys, halves, sums = _added(gram_key(halves), halves, [np.concatenate(pair) for pair in zip(end, start)])
        return _dealt(shorter, keys, dict(zip([*names[:-1], *SUMS], [*halves, *sums])))

    def store(key: tuple, rows: pa.Table) -> pa.Table:
        words = [_flat(rows, name).astype(np.int64) for name in names]
        given = [_flat(rows, name).astype(np.int64) for name in SUMS if name in rows.column_names]
        keys, words, sums = _added(gram_key(words), words, given)
        count, total, *few = sums if len(sums) > 1 else sums + [np.zeros(len(keys), np.int64)] * 4
        rest = sum(cut * n for cut, n in zip(above[1:], few)) / np.maximum(total, 1)
        table.write(key[0].as_py(), keys, count, total, rest)
        seen = np.bincount(np.minimum(count, 5), minlength=6)[1:]
        summary = pa.table({"part": [-1], "seen": [seen], "sum": [int(count.sum())]})
        batches = about_shorter(words, count) if shorter else []
        tables = [schema.empty_table(), summary, *(pa.Table.from_batches([batch]) for batch in batches)]
        return pa.concat_tables(tables, promote_options="default")

    kinds = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'array<long>'}" for f in schema)
    return rows.groupBy("part").applyInArrow(store, kinds)


def fit_language_model(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> LanguageModel:
    """Count all texts and store the model in the shared folder.

    Null and empty texts count as an end mark each.  Without any rows the model
    knows no word, and gives every token probability 1.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    folder = shared_folder(spark, "language-model")
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = SortedArrays(folder, "words", max(1, (tasks - 1).bit_length()), {"uses": "i8"})
    firsts, tokens = _store_words(texts, words)
    bits = max(1, (max(tasks, tokens // PART_GRAMS) - 1).bit_length())
    # the longest n-grams are most of the model: their counts take four bytes
    shapes = {n: {"count": "i8", "total": "i8", "rest": "f8"} for n in range(1, order)} | {order: {"count": "f4"}}
    grams = {n: SortedArrays(folder, f"grams{n}", bits, shape) for n, shape in shapes.items()}
    model = LanguageModel(order, words, firsts, grams, {order + 1: (0.0,) * 4}, tokens, 1, 1.0)
    rows = _count_grams(texts, model, grams[order])
    for n in range(order, 0, -1):
        about = stored(_store_grams(rows, n, grams[n], grams.get(n - 1), model.discounts[n + 1]), f"grams{n}")
        few = about.where("part < 0").select(*(F.coalesce(F.sum(F.col("seen")[i]), F.lit(0)) for i in range(5)), F.sum("sum"))
        *seen, follows = few.first()
        model.discounts[n] = cut = _discounts(*seen[:4])
        rows = about.where("part >= 0").drop("seen", "sum")
    left = cut[1] * seen[0] + cut[2] * seen[1] + cut[3] * sum(seen[2:])
    return model._replace(follows=follows, rest=left / follows) if tokens else model


def _token_scores(model: LanguageModel, hashes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Per token of all texts: is it known, its smoothed frequency, its probability after the words before it."""
    numbers, uses = model.numbers(hashes)
    words = aligned(numbers, sizes, model.order)
    vocabulary = model.firsts[-1]
    frequency = (uses + 0.5) / (model.tokens + 0.5 * (vocabulary + 1))
    chance = model.rest / (vocabulary + 1)
    for n in range(1, model.order + 1):
        count = model.grams[n].get(gram_key(words[-n:]))[1]
        kept = count - np.array(model.discounts[n])[np.minimum(count, 3).astype(np.int64)]
        if n == 1:
            chance = chance + kept / model.follows
            continue
        _, _, total, rest = model.grams[n - 1].get(gram_key(words[-n:-1]))
        chance = np.where(total > 0, kept / np.maximum(total, 1) + rest * chance, chance)
    return [uses > 0, np.log10(frequency), np.log10(chance)]


def text_scores(model: LanguageModel, text: Column) -> Column:
    """Scores of a whole text, a null one taken as empty.

    A struct of ``n_tokens`` (words and the end mark), ``n_known`` (those in the
    training texts), ``base_score`` (log10 probability by smoothed word
    frequencies alone) and ``score`` (log10 probability by the model).
    """

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scores(texts: pd.Series) -> pd.DataFrame:
        rows = [np.empty((0, 4))]
        for part in balanced_batches([len(text) for text in texts]):
            hashed = [word_hashes(text) for text in texts[part]]
            sizes = np.array([len(words) for words in hashed])
            columns = _token_scores(model, np.concatenate(hashed), sizes)
            sums = [np.add.reduceat(column, np.cumsum(sizes) - sizes, dtype=float) for column in columns]
            rows.append(np.column_stack([sizes, *sums]))
        found = pd.DataFrame(np.concatenate(rows), columns=["n_tokens", "n_known", "base_score", "score"])
        return found.astype({"n_tokens": "int64", "n_known": "int64"})

    return scores(F.coalesce(text, F.lit("")))
