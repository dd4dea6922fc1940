"""Fill-in-the-middle: texts cut into prefix, middle and suffix, and put together in another order.

A model trained on such texts learns to write what stands between two pieces.
Cuts lie between tokens.  Where the tokens of many texts end is kept as a
learned index: straight lines that give a boundary's place from its rank, and
one small number per boundary that corrects the line exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.batches import limit_batches
from casebook.llm.token_counts import balanced_batches

#: A line may be off by this many characters, so that a correction fits into one byte.
MAX_ERROR = 127
#: Boundaries that a line covers at first; lines that are off by more are halved.
FIRST_SPAN = 1024
#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Share of texts that are rearranged, and of these the share that starts with the suffix, in percent.
REARRANGED, SUFFIX_FIRST = 50, 80
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class RankIndex:
    """Ascending whole numbers, found by their rank through lines with a bounded error."""

    def __init__(self, places: np.ndarray):
        count = len(places)
        starts = np.arange(0, count, FIRST_SPAN)
        while True:
            self.starts, self.firsts = starts, places[starts]
            spans = np.diff(starts, append=count)
            lasts = places[starts + spans - 1]
            self.slopes = (lasts - self.firsts) / np.maximum(spans - 1, 1)
            error = places - self._predict(np.arange(count), np.repeat(np.arange(len(starts)), spans))
            worst = np.maximum.reduceat(np.abs(error), starts) if count else error
            wide = worst > MAX_ERROR
            if not wide.any():
                break
            starts = np.sort(np.concatenate([starts, (starts + (spans + 1) // 2)[wide]]))
        self.residuals = error.astype(np.int8)

    def _predict(self, ranks: np.ndarray, lines: np.ndarray) -> np.ndarray:
        return self.firsts[lines] + np.rint(self.slopes[lines] * (ranks - self.starts[lines])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """The numbers at ``ranks``."""
        lines = np.searchsorted(self.starts, ranks, side="right") - 1
        return self._predict(ranks, lines) + self.residuals[ranks]


def token_ends(text: bytes) -> np.ndarray:
    """Where the tokens of a UTF-8 text end, in characters, after a first 0.

    A token is a word with the white space before it; white space at the end of
    the text is a token too.
    """
    data = np.frombuffer(text, np.uint8)
    word = ~SPACES[data]
    ends = np.flatnonzero(word & ~np.append(word[1:], False)) + 1
    if len(data) and not word[-1]:
        ends = np.append(ends, len(data))
    continued = np.cumsum((data & 0xC0) == 0x80)
    return np.concatenate([[0], ends - continued[ends - 1]]).astype(np.int64)


def _cut(texts: list[bytes], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Tokens of each text and where its middle starts and ends, by one index for all texts."""
    ends = [token_ends(text) for text in texts]
    counts = np.array([len(e) for e in ends])
    ranks = np.cumsum(counts) - counts
    offsets = np.cumsum([0, *(e[-1] for e in ends[:-1])])
    index = RankIndex(np.concatenate(ends) + np.repeat(offsets, counts))
    one, two = first % counts, second % counts
    places = [index[ranks + cut] - offsets for cut in (np.minimum(one, two), np.maximum(one, two))]
    return np.column_stack([counts - 1, *places])


def middle_span(text: Column, first: Column, second: Column) -> Column:
    """Tokens of a text (``n``), and the characters before its middle (``start``) and its suffix (``end``).

    The cuts are ``first`` and ``second`` modulo the number of places to cut.
    """

    @F.pandas_udf("n long, start long, end long")
    def spans(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        data = [text.encode() for text in texts]
        one, two = first.to_numpy(np.int64), second.to_numpy(np.int64)
        cuts = [_cut(data[part], one[part], two[part]) for part in balanced_batches([len(t) for t in data])]
        return pd.DataFrame(np.concatenate([np.empty((0, 3), np.int64), *cuts]), columns=["n", "start", "end"])

    return spans(text, first, second)


def draws(key: Column, seed: int = 42) -> list[Column]:
    """Four random numbers below 2**32 that follow from the key and the seed alone."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(hashed, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> DataFrame:
    """Rearrange texts for training.

    Returns the id, ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``, one row per input row.  ``plain`` texts
    stay as they are: about half of all, empty ones, and those that hold one of
    the marks.  The others are ``psm`` (prefix, suffix, middle) or ``spm``
    (suffix, prefix, middle), each piece after its mark; ``restored`` gives the
    text back.  A null text counts as empty.  Choices follow from id and seed,
    so rows that share an id, or have none, are treated alike.  An empty table
    gives no rows.
    """
    limit_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    drawn = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.array(*draws(F.col(id_col), seed)).alias("draw"))
    cut = drawn.select("*", middle_span(F.col("text"), F.col("draw")[0], F.col("draw")[1]).alias("cut"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("text") == "") | marked | (F.col("draw")[2] % 100 >= REARRANGED), "plain")
        .when(F.col("draw")[3] % 100 < SUFFIX_FIRST, "spm")
        .otherwise("psm")
    )
    start, end = F.col("cut.start"), F.col("cut.end")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), start.cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", (start + 1).cast("int"), (end - start).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", (end + 1).cast("int"), F.length("text")))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        F.col("id").alias(id_col),
        F.col("cut.n").alias("n"),
        "form",
        F.when(moved, start).alias("prefix_chars"),
        F.when(moved, end - start).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    pieces = F.split(output, "<[PSM]>")
    ordered = F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2])).otherwise(
        F.concat(pieces[2], pieces[3], pieces[1])
    )
    return F.when(form == "plain", output).otherwise(ordered)
