"""Secrets in texts: known patterns, and strings with the format of the credentials that those find."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.batches import limit_batches
from casebook.llm.automata import FormatAutomaton
from casebook.sources.sinks import stored

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ASSIGNED = 12
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
#: What may be a credential: a long run of their characters with letters and digits.
_CANDIDATE = re.compile("[A-Za-z0-9+/_.=-]{16,}")
#: Marks that a credential may hold, but that also part it from a name or end a sentence.
_MARKS = re.compile("[+/_.=-]+")
_LEAST = 16
_DIGIT = re.compile("[0-9]")
_LETTER = re.compile("[A-Za-z]")
KINDS = ("assign", "access", "hex", "format")
#: Labelled credentials of each kind that an automaton is learned from at most.
EXAMPLES = 500
#: Characters by class: hexadecimal and other small letters and capitals, and digits.
_CLASSES = str.maketrans(
    {c: "h" for c in "abcdef"}
    | {c: "l" for c in "ghijklmnopqrstuvwxyz"}
    | {c: "H" for c in "ABCDEF"}
    | {c: "L" for c in "GHIJKLMNOPQRSTUVWXYZ"}
    | {c: "9" for c in "0123456789"}
)


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text; ``kind`` is a position in ``KINDS``."""

    start: int
    kind: int
    end: int


class CredentialFormat(NamedTuple):
    """A string has the format if it is no less likely than ``least``."""

    automaton: FormatAutomaton
    least: float


def known_secrets(text: str) -> list[tuple[Span, str]]:
    """Matches of the known patterns with the credential that each holds, leftmost first within a kind."""
    found = [
        (Span(m.start(), 0, m.end()), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= _ASSIGNED
    ]
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        found += [(Span(m.start(), kind, m.end()), m[0]) for m in pattern.finditer(text)]
    return found


def find_secrets(text: str, formats: list[CredentialFormat]) -> list[Span]:
    """Known secrets, and candidates that have one of the ``formats`` and reach beyond those, by start and kind.

    A candidate is a run of a credential's characters or a part of it between
    marks; of a run's parts, those within a longer one that has a format are
    left out.
    """
    spans = [span for span, _ in known_secrets(text)]
    known = list(spans)
    for match in _CANDIDATE.finditer(text):
        if not (_DIGIT.search(match[0]) and _LETTER.search(match[0])):
            continue
        symbols, at, end = match[0].translate(_CLASSES), match.start(), 0
        marks = [mark.span() for mark in _MARKS.finditer(symbols)]
        stops = {len(symbols), *(start for start, _ in marks)}
        for start in sorted({0, *(stop for _, stop in marks)}):
            if len(symbols) - start < _LEAST:
                break
            stop = max((f.automaton.longest(symbols, start, stops, f.least) for f in formats), default=0)
            word = match[0][start:stop]
            if stop <= end or len(word) < _LEAST or not (_DIGIT.search(word) and _LETTER.search(word)):
                continue
            end = stop
            if not any(span.start <= at + start and at + stop <= span.end for span in known):
                spans.append(Span(at + start, 3, at + stop))
    return sorted(spans)


def learn_formats(docs: DataFrame, text_col: str = "text", examples: int = EXAMPLES) -> list[CredentialFormat]:
    """One format per kind of known secret, learned from at most ``examples`` distinct credentials in the texts.

    A format accepts what is at least as likely as all but the least likely
    twentieth of its examples.  Kinds that don't occur have no format.
    """

    limit_batches(docs.sparkSession)
    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(span.kind, value) for text in batch.column(0).to_pylist() for span, value in known_secrets(text)}
            kinds, values = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds, pa.int32()), pa.array(values, pa.string())], ["kind", "credential"]
            )

    found = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL").mapInArrow(
        labelled, "kind int, credential string"
    )
    order = Window.partitionBy("kind").orderBy(F.xxhash64("credential"), "credential")
    chosen = stored(
        found.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= examples), "credentials"
    )
    by_kind: dict[int, list[str]] = {}
    for row in chosen.orderBy("kind", "n").collect():
        by_kind.setdefault(row["kind"], []).append(row["credential"].translate(_CLASSES))
    formats = []
    for values in by_kind.values():
        automaton = FormatAutomaton(values)
        scores = sorted(map(automaton.likelihood, values))
        formats.append(CredentialFormat(automaton, scores[len(scores) // 20]))
    return formats


def secret_spans(text: Column, formats: list[CredentialFormat]) -> Column:
    """The spans of ``find_secrets`` as an array of ``kind``, ``start`` and ``end``; empty for a null text."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in find_secrets(t or "", formats)] for t in texts],
            dtype=object,
        )

    return spans(text)


def redact_secrets(text: Column, formats: list[CredentialFormat], mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``, overlapping ones by a single one; null stays null."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _redact(t, formats, mark) for t in texts], dtype=object)

    return redacted(text)


def _redact(text: str, formats: list[CredentialFormat], mark: str) -> str:
    pieces, at = [], 0
    for span in find_secrets(text, formats):
        if span.start >= at:
            pieces += [text[at : span.start], mark]
        at = max(at, span.end)
    return "".join([*pieces, text[at:]])
