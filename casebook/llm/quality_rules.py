"""Quality rules for texts: a table of thresholds compiled into one projection.

Everything here is a Spark expression; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.words import SPACE

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "al", "and", "are", "as", "at", "au", "auf", "be", "by", "con", "das", "de", "del", "den", "der", "des",
    "die", "du", "ein", "el", "elle", "en", "est", "et", "for", "from", "für", "in", "is", "ist", "it", "la", "las",
    "le", "les", "los", "mit", "nicht", "no", "of", "on", "or", "par", "pas", "por", "pour", "que", "qui", "se",
    "sich", "su", "sur", "that", "the", "this", "to", "un", "und", "une", "von", "was", "with", "zu",
)
SYMBOLS = "#*$%&|<>"
#: Texts below this, or with more than this share of words in repeated windows, fail outright.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class Threshold(NamedTuple):
    """A text is kept if ``ratio`` lies between ``least`` and ``most``, both included."""

    ratio: str
    least: float
    most: float


THRESHOLDS = (
    Threshold("mean_word_chars", 2.5, 12.0),
    Threshold("symbols_per_word", 0.0, 0.3),
    Threshold("stop_word_share", 0.05, 1.0),
    Threshold("repeated_line_share", 0.0, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text, the first find included.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window
    have theirs sorted, which puts equal ones side by side.
    """

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = let(
            ordered,
            lambda s: F.filter(
                s,
                lambda x, i: F.coalesce(F.get(s, i - 1)["hash"] == x["hash"], F.lit(False))
                | F.coalesce(F.get(s, i + 1)["hash"] == x["hash"], F.lit(False)),
            ),
        )
        nothing = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            F.sort_array(F.transform(again, lambda x: x["at"])),
            nothing,
            lambda seen, at: F.struct(
                at.alias("last"), (seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words")
            ),
            lambda seen: seen["words"],
        )

    hashes = let(
        words,
        lambda w: F.slice(
            F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2))),
            1,
            F.greatest(F.size(w) - 2, F.lit(0)),
        ),
    )
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measures(text: Column) -> dict[str, Column]:
    """The counts and ratios that the thresholds refer to; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = words_of(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_words = F.size(words)
    per_word = F.greatest(n_words, F.lit(1))
    word_chars = F.length(F.translate(text, " \t\n\x0b\x0c\r", ""))
    n_symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    n_lines = F.size(lines)
    n_dup_lines = n_lines - F.size(F.array_distinct(lines))
    stop_words = F.size(F.filter(words, lambda word: F.lower(word).isin(*STOP_WORDS)))
    return {
        "n_words": n_words.cast("long"),
        "word_chars": word_chars.cast("long"),
        "n_symbols": n_symbols.cast("long"),
        "n_dup_lines": n_dup_lines.cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
        "mean_word_chars": word_chars / per_word,
        "symbols_per_word": n_symbols / per_word,
        "stop_word_share": stop_words / per_word,
        "repeated_line_share": n_dup_lines / F.greatest(n_lines, F.lit(1)),
    }


def quality_rules(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Apply the rules to every text.

    Returns the id, all ``measures``, ``base_failed`` (too few words, or too
    many in repeated windows) and ``kept`` (did not fail, and every ratio is
    within its threshold), one row per input row.  A null or empty text has no
    words and fails.
    """
    measured = docs.select(F.col(id_col), *(column.alias(name) for name, column in measures(F.col(text_col)).items()))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    within = F.lit(True)
    for rule in thresholds:
        within = within & F.col(rule.ratio).between(rule.least, rule.most)
    return measured.select("*", failed.alias("base_failed"), (~failed & within).alias("kept"))
