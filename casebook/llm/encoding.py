"""Token ids of many texts, with every distinct stretch of text encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, filterfalse
from struct import pack

import numpy as np
from tokenizers import Tokenizer

#: A control character between the stretches that are encoded in one call.
MARK = "\n\x01"
#: Characters encoded in one call.
CALL_CHARS = 1 << 14
#: Longer texts are encoded part by part.
PART_CHARS = 1 << 20
#: Distinct stretches remembered in a worker process; past that it forgets the
#: latest ones, down to nine tenths.  Frequent stretches turn up early, so they stay.
REMEMBERED = 300_000
#: Marks that a word's tokens do not depend on when they follow it.
CLOSING = ".,;:!?*$&#%|<>()"
#: How byte-level vocabularies write a space.
BYTE_SPACE = "\u0120"
#: Words that show whether the model alone encodes as the whole tokenizer does.
PROBES = ("a", "the", "qxzjvk")
#: White space whose parts the encoder may join into one token.
_LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n]\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def encoder(path: str) -> StretchEncoder:
    """The process's encoder for a vocabulary file."""
    return StretchEncoder(path)


class StretchEncoder:
    """Encodes texts as a ``tokenizers`` file does, without special tokens added, cut or padded.

    Both vocabularies in use split a text before a space or newline that
    precedes other text, whatever stands around it.  So a text is cut there, and
    each distinct stretch goes through the tokenizer once.  Texts where this
    does not hold (special tokens, long white space) are encoded as they are.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        *space, self._mark = self._plain([MARK])[0]
        self._mark_space = len(space)
        upper, lower = self._plain(["A", "a"])
        self._folds_case = np.array_equal(upper, lower)
        self._model = self._tokenizer.model
        self._word_start = self._start_of_words()
        self._known: dict[str, bytes] = {}
        self._first: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(parts) for parts in self._encoded(texts)]

    def lengths(self, texts: Sequence[str]) -> list[int]:
        """The number of ids of each text."""
        return [sum(map(len, parts)) // 4 for parts in self._encoded(texts)]

    def _start_of_words(self) -> str | None:
        """What the model wants before a word of letters a-z; None if it can't encode such words by itself."""
        whole = [ids.tobytes() for ids in self._plain([" " + word for word in PROBES])]
        for start in ("", BYTE_SPACE):
            if [self._word(start + word) for word in PROBES] == whole:
                return start
        return None

    def _word(self, word: str) -> bytes:
        ids = [token.id for token in self._model.tokenize(word)]
        return pack(f"<{len(ids)}I", *ids)

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in encoded]

    def _encoded(self, texts: Sequence[str]) -> Iterator[list[bytes]]:
        for known in (self._known, self._first):
            if len(known) > REMEMBERED:
                for _ in range(len(known) - REMEMBERED * 9 // 10):
                    known.popitem()
        cut = [self._stretches(text) for text in texts]
        later = chain.from_iterable(stretches[1:] for stretches in cut if stretches)
        self._learn(set(filterfalse(self._known.__contains__, later)))
        self._learn_first({stretches[0] for stretches in cut if stretches})
        for text, stretches in zip(texts, cut):
            if stretches:
                yield [self._first[stretches[0]], *map(self._known.__getitem__, stretches[1:])]
            else:
                yield [ids.tobytes() for ids in self._plain([text])]

    def _stretches(self, text: str) -> list[str] | None:
        """The text cut before spaces and newlines; a stretch after a space is kept without it."""
        if "\x01" in text or any(special in text for special in self._special):
            return None
        if self._mark_space and _LONG_SPACE.search(text):
            return None
        if self._folds_case:
            text = text.encode().lower().decode()  # A-Z only
        return text.replace("\n", " \n" if self._mark_space else " ").split(" ")

    def _learn_first(self, stretches: set[str]) -> None:
        """Encode stretches that no white space precedes."""
        new = list(stretches.difference(self._first))
        self._first.update(zip(new, (ids.tobytes() for ids in self._plain(new))))

    def _learn(self, stretches: set[str]) -> None:
        """Encode stretches; a word that marks follow is encoded without them, once for all marks.

        That needs a word whose lower-case form ends in a letter or digit too: a
        dotted capital I becomes an i and a combining dot, which joins the marks.
        """
        closed = [(s, word) for s in stretches if (word := s.rstrip(CLOSING)) != s and word[-1:].lower()[-1:].isalnum()]
        self._learn_first({s[len(word) :] for s, word in closed})
        whole = stretches.difference(s for s, _ in closed).union(word for _, word in closed)
        self._learn_whole(whole.difference(self._known))
        self._known.update((s, self._known[word] + self._first[s[len(word) :]]) for s, word in closed)

    def _learn_whole(self, stretches: set[str]) -> None:
        if self._word_start is not None:
            words = [s for s in stretches if s.isascii() and s.isalpha()]
            self._known.update((word, self._word(self._word_start + word)) for word in words)
            stretches = stretches.difference(words)
        for group in _groups(stretches):
            calls = [MARK.join(s if s[:1] == "\n" else " " + s for s in group)]
            ids = self._plain(calls)[0]
            marks = np.flatnonzero(ids == self._mark)
            starts = [0, *(4 * (marks + 1)).tolist()]
            ends = [*(4 * (marks - self._mark_space)).tolist(), 4 * len(ids)]
            raw = ids.tobytes()
            self._known.update(zip(group, (raw[a:b] for a, b in zip(starts, ends)), strict=True))


def _groups(stretches: set[str]) -> Iterator[list[str]]:
    group: list[str] = []
    size = 0
    for stretch in stretches:
        group.append(stretch)
        size += len(stretch)
        if size >= CALL_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def parts(text: str, most: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text into parts whose tokens together are those of the whole.

    A cut is made before a single space or newline between other characters,
    the first such place after ``most`` characters; a text without one stays whole.
    """
    start = 0
    while len(text) - start > most and (found := _BOUNDARY.search(text, start + most)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]
