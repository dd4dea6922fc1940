"""Passages that documents share, word for word or nearly so, by chaining shared seeds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import chain, groupby, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.batches import limit_batches
from casebook.llm.words import SPACE
from casebook.sources.sinks import stored

SEED_WORDS = 5
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
#: What a word between two seeds of a chain costs; a seed is worth its words.
GAP_COST = 0.1
#: A chain that covers fewer words is no reason to align two texts.
MIN_CHAIN_WORDS = 16
#: Shared seeds that a run of words with changes has at least.
MIN_LOOSE_SEEDS = 6
#: Part of a changed passage's words that lie in seeds of both texts.
MIN_UNCHANGED = 0.5
HASH_SEED = 42
#: Hashes keep 56 bits: the last byte is zero and takes no room once packed.
HASH_BITS = np.uint64(2**64 - 2**8)
#: Spreads ids and sums over all 64 bits.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Rows that a task gathers before it packs them, and bytes of text for each part of the hashes.
PACK_ROWS = 1_000_000
PART_BYTES = 4_000_000


def text_seeds(text: str) -> np.ndarray:
    """The hash of the seed at each word of a text, as far as a whole seed fits."""
    words = text.encode().lower().split()
    size = max(len(words) - SEED_WORDS + 1, 0)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(SEED_WORDS))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED, size)), np.uint64, size)
    return (hashes & HASH_BITS).view(np.int64)


def chain_matches(at: np.ndarray, other: np.ndarray) -> list[np.ndarray]:
    """Chains of matches that ascend in both texts, best first, as positions in ``at``, which ascends.

    A match extends the best chain that ends before it in both texts, less the
    cost of the gap, unless starting anew is better.  A Fenwick tree over the
    places in the other text keeps the best chain up to each place.
    """
    rank = np.searchsorted(np.unique(other), other) + 1
    tree = [(-np.inf, -1)] * (int(rank.max()) + 1)
    score, before = np.zeros(len(at)), np.full(len(at), -1)
    for i, (place, own, theirs) in enumerate(zip(rank.tolist(), at.tolist(), other.tolist())):
        best, r = (-np.inf, -1), place - 1
        while r > 0:
            best = max(best, tree[r])
            r -= r & -r
        gap = GAP_COST * (own + theirs)
        score[i] = SEED_WORDS
        if best[0] > gap:
            score[i] += best[0] - gap
            before[i] = best[1]
        entry, r = (score[i] + gap, i), place
        while r < len(tree):
            tree[r] = max(tree[r], entry)
            r += r & -r
    chains, used = [], np.zeros(len(at), bool)
    for i in np.argsort(-score, kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = int(before[i])
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def align(own: list[str], theirs: list[str], own_at: list[int], their_at: list[int]) -> tuple[int, int, int, int, float]:
    """Align two texts along a chain: start and end in each, and the share of words that match.

    Between two seeds the words are matched in order.  Beyond the first and the
    last seed the passage goes on while most words are equal.
    """
    matched = SEED_WORDS
    for (a, b), (c, d) in zip(zip(own_at, their_at), zip(own_at[1:], their_at[1:])):
        x, y = own[a + SEED_WORDS : c + SEED_WORDS], theirs[b + SEED_WORDS : d + SEED_WORDS]
        blocks = SequenceMatcher(None, x, y, autojunk=False).get_matching_blocks() if x != y else ()
        matched += sum(block.size for block in blocks) if x != y else len(x)
    left, more_left = _extend(own[: own_at[0]][::-1], theirs[: their_at[0]][::-1])
    own_end, their_end = own_at[-1] + SEED_WORDS, their_at[-1] + SEED_WORDS
    right, more_right = _extend(own[own_end:], theirs[their_end:])
    start, other_start, end, other_end = own_at[0] - left, their_at[0] - left, own_end + right, their_end + right
    similarity = 2 * (matched + more_left + more_right) / (end - start + other_end - other_start)
    return start, end, other_start, other_end, similarity


def _extend(own: list[str], theirs: list[str]) -> tuple[int, int]:
    """Length and equal words of the best common start, where a different word costs four equal ones."""
    score = best = length = equal = matched = 0
    for i, (a, b) in enumerate(zip(own, theirs), 1):
        score += 1 if a == b else -4
        equal += a == b
        if score > best:
            best, length, matched = score, i, equal
        elif score < best - 12:
            break
    return length, matched


def shared_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with another one.

    Returns ``doc_id``, ``start`` and ``end`` (words, end exclusive), ``other_id``,
    ``other_start``, ``other_end`` and ``similarity`` (share of matching words, at
    least ``min_similarity``).  Words are split at ASCII white space, and case
    does not matter.

    Each seed, and each exact repeat of ``min_words`` words, links the documents
    that hold it to the first and the last of them by id, not to each other, so a
    passage in n documents gives about n rows.  Where these links leave shared
    words without a passage, the document is compared with every other one that
    may share it there, as long as half of the passage's words lie in runs of
    five unchanged ones.  Every copy in a text has its own
    row, save the first one in the first document; a document's passage within a
    longer one of its own is left out.  Ids are
    integers; rows without an id or a text take no part, and rows that share an
    id count as one document.
    """
    limit_batches(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")
    )
    chains, seeds, parts = _chains(texts, min_words)
    linked = stored(_passages(texts, chains, min_words, min_similarity), "passages")
    pairs = _partners_sought(seeds, linked, parts, min_words)
    compared = _passages(texts, _compared(texts, pairs, min_words), min_words, min_similarity)
    return linked.unionByName(compared).distinct()


def _passages(texts: DataFrame, chains: DataFrame, min_words: int, min_similarity: float) -> DataFrame:
    """The passages that both texts have along chains of seeds."""
    chains = chains.select("*", F.col("own_at")[0].alias("start"), F.element_at("own_at", -1).alias("end"), F.col("other_at")[0].alias("other_start"))
    chains = stored(_longest(chains.withColumn("certain", _is_passage(min_words, min_similarity))), "chains")
    key = ["doc", "other", "start", "other_start"]
    sides = chains.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("own"), F.col("doc").alias("id"), F.col("own_at").alias("at")),
                F.struct(F.lit(False).alias("own"), F.col("other").alias("id"), F.col("other_at").alias("at")),
            )
        ).alias("side"),
    ).select(*key, "side.*")
    # words a single blank apart, so that cutting some out of a text takes no pattern
    words = F.trim(F.regexp_replace(F.lower("text"), SPACE + "+", " "))
    # most documents share no passage: while the list of the others is small, Spark leaves them out before the shuffle
    linked = stored(sides.select("id").distinct(), "linked")
    own_texts = texts.withColumnRenamed("doc", "id").join(linked, "id", "left_semi").select("id", words.alias("words"))
    first = F.greatest(F.col("at")[0] - min_words, F.lit(0))
    last = F.element_at("at", -1) + SEED_WORDS + min_words
    cut = (
        sides.select("*", first.alias("first"), last.alias("last"))
        .join(own_texts, "id")
        .withColumn("words", F.expr("substring_index(words, ' ', last)"))
        .withColumn("words", F.expr("substring_index(words, ' ', first - 1 - length(words) + length(replace(words, ' ', '')))"))
        .select(*key, "own", F.struct("first", "words", "at").alias("cut"))
    )
    pairs = cut.groupBy(*key).agg(F.max(F.when(F.col("own"), F.col("cut"))).alias("a"), F.max(F.when(~F.col("own"), F.col("cut"))).alias("b"))

    @F.pandas_udf("start int, end int, other_start int, other_end int, similarity double")
    def aligned(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for x, y in zip(a.itertuples(index=False), b.itertuples(index=False)):
            own_at, their_at = (np.asarray(side.at) - side.first for side in (x, y))
            start, end, other_start, other_end, similarity = align(
                x.words.split(" "), y.words.split(" "), own_at.tolist(), their_at.tolist()
            )
            rows.append((start + x.first, end + x.first, other_start + y.first, other_end + y.first, similarity))
        return pd.DataFrame(rows, columns=["start", "end", "other_start", "other_end", "similarity"])

    found = pairs.select("doc", "other", aligned("a", "b").alias("p")).select(
        F.col("doc").alias("doc_id"), "p.start", "p.end", F.col("other").alias("other_id"), "p.other_start", "p.other_end", "p.similarity"
    )
    long_enough = F.least(F.col("end") - F.col("start"), F.col("other_end") - F.col("other_start")) >= min_words
    return found.where(long_enough & (F.col("similarity") >= min_similarity)).distinct()


def _chains(texts: DataFrame, min_words: int) -> tuple[DataFrame, DataFrame, int]:
    """Chains of seeds that a document shares with the first or last one that holds them, and longer repeats.

    The seeds of a passage may all have other first and last documents, which
    hold only pieces of it.  So the shared seeds of every ``min_words`` words are
    looked up as a whole, too: ``exact`` runs, in which all seeds are shared, and
    ``loose`` ones, in which some words have changed.  Returns the seeds that may
    need more partners, too, and the number of parts that hashes are dealt to.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(max(size // PART_BYTES, 1024), 2**16)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                found = text_seeds(text)
                yield np.stack([found, np.full(len(found), doc), np.arange(len(found))])

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = {"exact": [], "loose": [], "rare": []}
        for places in _unpacked(batches):
            places = places[:, np.lexsort((places[1], places[0]))]
            yield _with_nulls(_chain_rows(_partners(places)))
            rare = _rare_seeds(places, min_words)
            yield _with_nulls(_unsettled(places, min_words), "unsettled")
            for kind, rows in (("exact", _long_runs(places, min_words)), ("loose", _loose_runs(places, min_words)), ("rare", rare)):
                runs[kind].append(rows)
                if sum(run.shape[1] for run in runs[kind]) > PACK_ROWS:
                    yield from (_with_nulls(batch, kind) for batch in _packed(runs[kind], parts))
                    runs[kind] = []
        for kind, held in runs.items():
            yield from (_with_nulls(batch, kind) for batch in _packed(held, parts))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places in _unpacked(batches):
            yield _repeat_rows(places, min_words)

    def rechained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places in _unpacked(batches):
            yield _chain_rows(_partners(places), least=SEED_WORDS)

    hashed = texts.mapInArrow(lambda batches: _packed(seeds(batches), parts), PACKED)
    found = stored(_dealt(_holders(hashed, parts)).mapInArrow(chained, f"{CHAINS}, {PACKED}, names array<long>, kind string"), "seed-chains")
    runs = lambda kind: found.where(F.col("kind") == kind).select("part", "size", "width", "data")
    repeats = _dealt(_holders(runs("exact"), parts)).mapInArrow(repeated, CHAINS)
    changed = _dealt(_holders(runs("loose"), parts)).mapInArrow(rechained, CHAINS)
    chains = found.where("kind IS NULL").select(*repeats.columns)
    return chains.unionByName(repeats).unionByName(changed), found, parts


CHAINS = "doc long, other long, own_at array<int>, other_at array<int>"
PACKED = "part int, size int, width int, data binary"


def _packed(pieces: Iterable[np.ndarray], parts: int, mix: np.uint64 = np.uint64(1)) -> Iterator[pa.RecordBatch]:
    """Columns of numbers as compressed blocks, one for each part of the first column, times ``mix``."""
    held, size = [], 0
    for piece in chain(pieces, [None]):
        if piece is not None and piece.shape[1]:
            held.append(piece)
            size += piece.shape[1]
        if not size or (piece is not None and size < PACK_ROWS):
            continue
        rows = np.concatenate(held, axis=1)
        held, size = [], 0
        value = rows[0].view(np.uint64) * mix
        part = ((value >> np.uint64(48)) * np.uint64(parts) >> np.uint64(16)).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        part, rows = part[order], rows[:, order]
        cuts = np.append(_starts(part), len(part))
        blocks = [
            # bytes of the same rank side by side, so that those of small numbers take no room
            pa.compress(rows[:, a:b].copy().view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)
            for a, b in zip(cuts[:-1], cuts[1:])
        ]
        columns = [pa.array(part[cuts[:-1]].astype(np.int32)), pa.array(np.diff(cuts).astype(np.int32)), pa.array([len(rows)] * len(blocks), pa.int32()), pa.array(blocks, pa.binary())]
        whole = pa.RecordBatch.from_arrays(columns, ["part", "size", "width", "data"])
        yield from (whole.slice(i, 500) for i in range(0, len(whole), 500))


def _dealt(packed: DataFrame) -> DataFrame:
    return packed.repartition("part").sortWithinPartitions("part")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The columns of one part at a time."""
    blocks = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, own in groupby(blocks, key=lambda block: block[0]):
        yield np.concatenate([_columns(size, width, data) for _, size, width, data in own], axis=1)


def _columns(size: int, width: int, data: bytes) -> np.ndarray:
    raw = pa.decompress(data, 8 * width * size, "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(width, 8, size).transpose(0, 2, 1).copy().view(np.int64)[..., 0]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it, the first row included."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def _holders(hashed: DataFrame, parts: int) -> DataFrame:
    """Places whose hash stands in several documents, with its first place in the first and in the last of those, and their number."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for rows in _unpacked(batches):
            order = np.argsort(rows[0])
            same = np.diff(rows[0][order]) == 0
            rows = rows[:, order[np.append(same, False) | np.append(False, same)]]
            hashes, doc, at = rows[:, np.lexsort((rows[2], rows[1], rows[0]))]
            if not len(doc):
                continue
            starts, held = _starts(hashes), _starts(hashes, doc)
            sizes = np.diff(np.append(starts, len(doc)))
            final = np.searchsorted(held, starts + sizes - 1, "right") - 1
            number = np.repeat(final - np.searchsorted(held, starts) + 1, sizes)
            first, last = np.repeat(starts, sizes), np.repeat(held[final], sizes)
            found = np.stack([doc, at, doc[first], at[first], doc[last], at[last], number])
            yield found[:, doc[first] != doc[last]]

    return _dealt(hashed).mapInArrow(lambda batches: _packed(shared(batches), parts, MIX), PACKED)


def _partners(places: np.ndarray) -> np.ndarray:
    """Matches as document, partner and the place in each; a hash's first place of all has no partner."""
    doc, at, first, first_at, last, last_at = places[:6]
    back = doc != first
    on = (doc != last) & (back | (at != first_at))
    pairs = np.concatenate([np.stack([doc, first, at, first_at])[:, back], np.stack([doc, last, at, last_at])[:, on]], axis=1)
    return pairs[:, np.lexsort((pairs[2], pairs[1], pairs[0]))]


def _long_runs(places: np.ndarray, min_words: int) -> np.ndarray:
    """Hash, document and place of every ``min_words`` words whose seeds are all shared; a seed's first place names it."""
    doc, at, first, first_at = places[:4]
    reach = max(min_words - SEED_WORDS, 0)
    size = max(len(doc) - reach, 0)
    whole = np.flatnonzero((doc[reach:] == doc[:size]) & (at[reach:] - at[:size] == reach))
    seed = _seed_names(first, first_at)
    total = np.zeros(len(whole), np.uint64)
    for step in [*range(0, reach, SEED_WORDS), reach]:
        total = (total ^ seed[whole + step]) * MIX
        total ^= total >> np.uint64(32)
    return np.stack([(total * MIX & HASH_BITS).view(np.int64), doc[whole], at[whole]])


def _seed_names(first: np.ndarray, first_at: np.ndarray) -> np.ndarray:
    seed = (first.view(np.uint64) * MIX ^ first_at.view(np.uint64)) * MIX
    return seed ^ seed >> np.uint64(29)


def _loose_runs(places: np.ndarray, min_words: int) -> np.ndarray:
    """Hash, document and place of the shared seeds of ``min_words`` words, where they reach far but leave gaps.

    Copies of a passage with changed words keep the same shared seeds in the
    same order; a document that only quotes a piece of it has fewer.
    """
    doc, at, first, first_at = places[:4]
    reach = max(min_words - SEED_WORDS, 0)
    seed = _seed_names(first, first_at)
    # a sum of seeds times powers, so that any run's hash is a difference of two sums
    powers = np.cumprod(np.full(len(doc), MIX)) if len(doc) else seed
    inverse = np.cumprod(np.full(len(doc), np.uint64(pow(int(MIX), -1, 2**64)))) if len(doc) else seed
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(seed * powers)])
    number = np.cumsum(np.diff(doc, prepend=doc[:1]) != 0) * (int(at.max(initial=0)) + reach + 2)
    start = np.arange(len(doc))
    end = np.searchsorted(number + at, number + at + reach, side="right")
    loose = (end - start <= reach) & (end - start >= MIN_LOOSE_SEEDS) & (at[end - 1] - at >= reach // 2)
    total = (sums[end] - sums[start]) * inverse
    total = (total ^ (total >> np.uint64(32))) * MIX
    return np.stack([(total[loose] & HASH_BITS).view(np.int64), doc[loose], at[loose]])


def _full_windows(group: np.ndarray, at: np.ndarray, min_words: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """First and last seed of every ``min_words`` words of which seeds cover a ``share``; rows ascend by group and place."""
    if not len(at):
        return np.zeros(0, int), np.zeros(0, int)
    place = group * (int(at.max()) + min_words + SEED_WORDS) + at
    inside = np.minimum(np.diff(place, append=place[-1] + SEED_WORDS), SEED_WORDS)
    before = np.cumsum(inside) - inside
    last = np.searchsorted(place, place + max(min_words - SEED_WORDS, 0), "right") - 1
    full = np.flatnonzero(before[last] - before + SEED_WORDS >= share * min_words)
    return full, last[full]


def _within(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``size`` rows lie in a window."""
    return np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(last + 1, minlength=size + 1))[:size] > 0


def _settled(places: np.ndarray, min_words: int) -> np.ndarray:
    """Which places lie in a passage for certain that the first or last holders of its seeds share."""
    doc, at = places[:2]
    settled = np.zeros(len(doc), bool)
    for near, far in ((places[2:4], places[4:6]), (places[4:6], places[2:4])):
        other, other_at = np.where(doc == near[0], far, near)
        order = np.lexsort((at, at - other_at, other, doc))
        starts = _starts(doc[order], other[order], (at - other_at)[order])
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(doc))))
        first, last = _full_windows(group, at[order], min_words, MIN_SIMILARITY)
        settled |= _within(len(doc), order[first], order[last])
    return settled


def _rare(doc: np.ndarray, at: np.ndarray, holders: np.ndarray, min_words: int) -> np.ndarray:
    """Which seeds can be the rarest that a changed passage shares with another document.

    Seeds at least as frequent must cover enough of the words around it.  Two
    documents with a passage in common have its rarest seed in common, so they
    meet there, and lines that stand in many documents bring none together.
    """
    starts = _starts(doc)
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(doc))))
    level = np.log2(holders).astype(int)
    rare = np.zeros(len(doc), bool)
    for least in np.unique(level):
        among = np.flatnonzero(level >= least)
        full = among[_within(len(among), *_full_windows(group[among], at[among], min_words, MIN_UNCHANGED))]
        rare[full[level[full] == least]] = True
    return rare


def _rare_seeds(places: np.ndarray, min_words: int) -> np.ndarray:
    """Name and document of rare seeds that more than two documents hold, and a zero: none looks for a partner yet."""
    doc, at, first, first_at, holders = places[[0, 1, 2, 3, 6]]
    met = np.flatnonzero(_rare(doc, at, holders, min_words) & (holders > 2))
    return np.stack([_met_names(first, first_at)[met], doc[met], np.zeros(len(met), np.int64)])


def _met_names(first: np.ndarray, first_at: np.ndarray) -> np.ndarray:
    return (_seed_names(first, first_at) * MIX & HASH_BITS).view(np.int64)


def _unsettled(places: np.ndarray, min_words: int) -> pa.RecordBatch:
    """Each document's seeds outside of certain passages, with their holders; of two holders the other one names the seed."""
    doc, at, first, first_at, last, _, holders = places[:, ~_settled(places, min_words)]
    names = np.where(holders == 2, np.where(doc == first, last, first), _met_names(first, first_at))
    starts = _starts(doc)
    cuts = pa.array(np.append(starts, len(doc)), pa.int32())
    lists = [pa.ListArray.from_arrays(cuts, pa.array(column, kind)) for column, kind in ((at, pa.int32()), (holders, pa.int32()), (names, pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.array(doc[starts]), *lists], ["doc", "own_at", "other_at", "names"])


def _partners_sought(seeds: DataFrame, linked: DataFrame, parts: int, min_words: int) -> DataFrame:
    """Pairs of documents that may share a passage where ``linked`` ones leave shared words over."""

    def sought(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((4, 0), np.int64)]
            for doc, at, holders, names, spans in zip(*batch.columns):
                at, holders, names = (column.values.to_numpy() for column in (at, holders, names))
                left = np.ones(len(at), bool)
                for span in spans.as_py() or ():
                    left &= (at < span["start"]) | (at >= span["end"])
                found.append(np.stack([np.full(len(at), doc.as_py()), at, holders, names])[:, left])
            doc, at, holders, names = np.concatenate(found, axis=1)
            rare = _rare(doc, at, holders, min_words)
            yield pa.RecordBatch.from_arrays([pa.array(doc[rare]), pa.array(names[rare]), pa.array(holders[rare] == 2)], ["doc", "other", "alone"])

    def seeking(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            doc, names = (batch.column(name).to_numpy() for name in ("doc", "other"))
            yield np.stack([names, doc, np.ones(len(doc), np.int64)])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _unpacked(batches):
            for pairs in _meetings(rows):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["doc", "other"])

    spans = linked.select("doc_id", "start", "end").unionByName(linked.select(F.col("other_id").alias("doc_id"), F.col("other_start").alias("start"), F.col("other_end").alias("end")))
    spans = spans.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    unsettled = seeds.where(F.col("kind") == "unsettled").join(spans, "doc", "left").select("doc", "own_at", "other_at", "names", "spans")
    left = stored(unsettled.mapInArrow(sought, "doc long, other long, alone boolean"), "sought")
    packed = left.where(~F.col("alone")).mapInArrow(lambda batches: _packed(seeking(batches), parts), PACKED)
    rare = seeds.where(F.col("kind") == "rare").select(*packed.columns)
    pairs = _dealt(rare.unionByName(packed)).mapInArrow(met, "doc long, other long")
    alone = left.where("alone").select(F.greatest("doc", "other").alias("doc"), F.least("doc", "other").alias("other"))
    return stored(pairs.unionByName(alone).distinct(), "pairs")


def _meetings(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of each document that looks for a partner at a seed and the others that hold it."""
    seed, doc, seeks = rows[:, np.lexsort((-rows[2], rows[1], rows[0]))]
    once = _starts(seed, doc)
    seed, doc, seeks = seed[once], doc[once], seeks[once]
    starts = _starts(seed)
    sizes = np.diff(np.append(starts, len(seed)))
    seeking = np.flatnonzero(seeks)
    group = np.searchsorted(starts, seeking, "right") - 1
    total = np.cumsum(sizes[group])
    for part in np.split(np.arange(len(seeking)), np.flatnonzero(np.diff(total // PACK_ROWS)) + 1):
        size = sizes[group[part]]
        own = np.repeat(seeking[part], size)
        other = np.repeat(starts[group[part]] - np.cumsum(size) + size, size) + np.arange(len(own))
        new = (doc[own] > doc[other]) | ((doc[own] < doc[other]) & (seeks[other] == 0))
        yield np.unique(np.stack([doc[own], doc[other]])[:, new], axis=1)


def _compared(texts: DataFrame, pairs: DataFrame, min_words: int) -> DataFrame:
    """Chains of all seeds that the two documents of each pair share."""

    @F.pandas_udf("array<long>")
    def seeds(text: pd.Series) -> pd.Series:
        return text.map(text_seeds)

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [np.zeros((4, 0), np.int64)]
            for doc, other, own, theirs in zip(*batch.columns):
                own, theirs = (side.values.to_numpy() for side in (own, theirs))
                found, places = np.unique(theirs, return_index=True)
                at = np.flatnonzero(np.isin(own, found))
                if len(_full_windows(np.zeros(len(at), int), at, min_words, MIN_UNCHANGED)[0]):
                    ids = (np.full(len(at), side.as_py()) for side in (doc, other))
                    matches.append(np.stack([*ids, at, places[np.searchsorted(found, own[at])]]))
            pairs = np.concatenate(matches, axis=1)
            yield _chain_rows(pairs[:, np.lexsort((pairs[2], pairs[1], pairs[0]))], least=int(MIN_UNCHANGED * min_words))

    ids = pairs.select(F.explode(F.array("doc", "other")).alias("doc")).distinct()
    hashed = texts.join(ids, "doc", "left_semi").select("doc", seeds("text").alias("own"))
    theirs = hashed.withColumnsRenamed({"doc": "other", "own": "theirs"})
    return pairs.join(hashed, "doc").join(theirs, "other").select("doc", "other", "own", "theirs").mapInArrow(chained, CHAINS)


def _repeat_rows(places: np.ndarray, min_words: int) -> pa.RecordBatch:
    """Runs of words that stand in the same order in the first document that holds them, one chain each.

    A text that repeats itself has many runs that overlap; those that cover all
    repeated words are enough.
    """
    doc, at, first, first_at, last, last_at = places[:6]
    own = doc == first
    other, other_at = np.where(own, last, first), np.where(own, last_at, first_at)
    rows = np.stack([doc, other, at, other_at])[:, ~own | (at != first_at)]
    rows = rows[:, np.lexsort((rows[2], rows[1], rows[0]))]
    doc, other, at, other_at = rows
    starts = _starts(doc, other, at - other_at, at - np.arange(len(at)))
    ends = np.append(starts[1:], len(at))[: len(starts)]
    kept = _cover(doc[starts], at[starts], at[ends - 1] + min_words)
    found = []
    for a, b in zip(starts[kept], ends[kept]):
        reach = at[b - 1] - at[a] + max(min_words - SEED_WORDS, 0)
        steps = np.append(np.arange(0, reach, SEED_WORDS), reach)
        found.append((doc[a], other[a], at[a] + steps, other_at[a] + steps))
    return _chain_batch(found)


def _is_passage(min_words: int, min_similarity: float) -> Column:
    """True for a chain that is long enough, keeps step in both texts and has enough words inside its seeds."""
    length = F.col("end") - F.col("start") + SEED_WORDS
    shift = F.array_distinct(F.zip_with("own_at", "other_at", lambda a, b: a - b))
    steps = F.zip_with(F.slice("own_at", 2, F.size("own_at")), F.slice("own_at", 1, F.size("own_at") - 1), lambda b, a: b - a)
    inside = F.aggregate(steps, F.lit(SEED_WORDS), lambda total, step: total + F.least(step, F.lit(SEED_WORDS)))
    return (length >= min_words) & (F.size(shift) == 1) & (inside >= min_similarity * length)


def _cover(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[int]:
    """The fewest spans that cover all words of each document that any span covers."""
    kept, best, now, reach = [], None, None, 0
    for i in np.lexsort((-end, start, doc)).tolist():
        if best is not None and (doc[i] != now or start[i] > reach):
            kept.append(best)
            reach, best = end[best], None
        if doc[i] != now:
            now, reach = doc[i], 0
        if end[i] > reach and (best is None or end[i] > end[best]):
            best = i
    return kept if best is None else [*kept, best]


def _chain_rows(matches: np.ndarray, least: int = MIN_CHAIN_WORDS) -> pa.RecordBatch:
    """The chains of every pair of documents that cover ``least`` words; a pair has at most as many matches as a text has words."""
    starts = _starts(matches[0], matches[1])
    ends = np.append(starts[1:], matches.shape[1])[: len(starts)]
    wide = matches[2][ends - 1] - matches[2][starts] + SEED_WORDS >= least
    found = []
    for a, b in zip(starts[wide], ends[wide]):
        doc, other, at, other_at = _thinned(matches[:, a:b])
        for links in chain_matches(at, other_at):
            if at[links[-1]] - at[links[0]] + SEED_WORDS >= least:
                found.append((doc[0], other[0], at[links], other_at[links]))
    return _chain_batch(found)


def _thinned(matches: np.ndarray) -> np.ndarray:
    """Of matches in a row, those that cover the same words without overlap, and the last one."""
    at, other_at = matches[2:]
    starts = _starts(at - other_at, at - np.arange(len(at)))
    sizes = np.diff(np.append(starts, len(at)))
    kept = (np.arange(len(at)) - np.repeat(starts, sizes)) % SEED_WORDS == 0
    kept[starts + sizes - 1] = True
    return matches[:, kept]


def _chain_batch(found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    doc, other, at, other_at = zip(*found) if found else ((), (), (), ())
    places = pa.list_(pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(other, pa.int64()), pa.array(at, places), pa.array(other_at, places)],
        ["doc", "other", "own_at", "other_at"],
    )


def _with_nulls(batch: pa.RecordBatch, kind: str | None = None) -> pa.RecordBatch:
    """The batch with all columns of chains and of packed blocks, null where it has none, and their ``kind``."""
    places = pa.list_(pa.int32())
    kinds = {"doc": pa.int64(), "other": pa.int64(), "own_at": places, "other_at": places, "part": pa.int32(), "size": pa.int32(), "width": pa.int32(), "data": pa.binary(), "names": pa.list_(pa.int64())}
    have = batch.schema.names
    columns = [batch.column(name) if name in have else pa.nulls(len(batch), kind) for name, kind in kinds.items()]
    columns.append(pa.array([kind] * len(batch), pa.string()))
    return pa.RecordBatch.from_arrays(columns, [*kinds, "kind"])


def _longest(chains: DataFrame) -> DataFrame:
    """Chains that don't lie within a certain passage of the same document."""
    earlier = (
        Window.partitionBy("doc")
        .orderBy("start", F.desc("end"), F.desc("certain"), "other", "other_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = F.coalesce(F.max(F.when(F.col("certain"), F.col("end"))).over(earlier) >= F.col("end"), F.lit(False))
    return chains.withColumn("covered", covered).where(~F.col("covered")).drop("covered")
