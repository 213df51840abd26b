"""Finding benchmark passages in documents, also where words were changed.

Texts are sequences of words (letters and digits, case ignored).  A document
holds a benchmark item of n words if one of its n-word windows is within
``tolerance * n`` word edits of the item.

1. An edit destroys at most two of a window's word pairs, so windows with too
   few pairs of the benchmark cannot match and are skipped.
2. A random walk over each remaining window (CGK embedding) turns edit distance
   into Hamming distance: it writes the current word at each step and moves on
   or stays by a random bit of step and word.
3. Windows and items of one length that agree on a few sampled steps are
   candidates.  Steps are sampled from those that walks reach before they end,
   and sampling is repeated until, on made-up passages at the full tolerance,
   the target recall is measured.
4. Candidates are verified by their exact edit distance.

Null and empty texts and rows without doc_id match nothing, items without words are ignored, repeated
rows are reported each, an empty benchmark or corpus gives an empty result.
Texts that end within a passage match if what is missing fits the tolerance.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gmvkit.llm.tables import read_table
from gmvkit.llm.words import ALPHANUMERIC, mix, text_bytes, text_parts, word_hashes
from gmvkit.session import ship_package

TOLERANCE = 0.2
#: Steps per key, and keys taken from one random walk.
SAMPLED_STEPS, WALK_KEYS = 3, 32
#: Share of passages at the full tolerance that the keys find, and the most keys for it.
RECALL, MOST_KEYS = 0.98, 512
#: Windows whose keys are held at once, and windows whose word pairs are.
KEYED_WINDOWS, PAIRED_WINDOWS = 8_000, 5_000
#: Benchmark characters that one pass over the documents looks for.
PASS_CHARS = 32_000_000
#: Words of windows that a task gathers before it compares them with the items.
HELD_WORDS = 1_000_000
SCHEMA = "doc_id long, item_id long, distance long, item_words long, start long, end long"


class Items(NamedTuple):
    """Benchmark items of one length."""
    ids: np.ndarray
    words: np.ndarray  # items x length
    pairs: np.ndarray  # sorted distinct hashes of neighbouring words
    keys: np.ndarray  # keys x items


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[..., :-1] * np.uint64(5) + words[..., 1:])


def walk(windows: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """CGK embedding, up to the step that few walks pass: they end after two steps per word on average."""
    count, length = windows.shape
    padded = np.concatenate([windows, np.zeros((count, 1), np.uint64)], axis=1)
    at, rows = np.zeros(count, np.int64), np.arange(count)
    for step in range(max(1, 3 * length // 2)):
        word = padded[rows, at]
        yield word
        move = mix(word + np.uint64(seed * 100_003 + step + 1)) & np.uint64(1)
        at = np.minimum(at + move.astype(np.int64), length)


def sampled_keys(windows: np.ndarray, keys: int) -> np.ndarray:
    """``keys`` hashes per window, each from a few sampled steps of a walk."""
    length = windows.shape[1]
    random, steps = np.random.default_rng(length), max(1, 3 * length // 2)
    out = np.zeros((keys, len(windows)), np.uint64)
    for low in range(0, keys, WALK_KEYS):
        chosen = np.zeros((WALK_KEYS, steps), bool)
        for own in chosen:
            own[random.choice(steps, min(SAMPLED_STEPS, steps), replace=False)] = True
        for step, words in enumerate(walk(windows, low // WALK_KEYS)):
            for key in low + np.flatnonzero(chosen[:keys - low, step]):
                out[key] = mix(out[key] * np.uint64(7) + words + np.uint64(step))
    return out


def edited(passages: np.ndarray, edits: int, random: np.random.Generator) -> np.ndarray:
    """Passages after ``edits`` random insertions, deletions and replacements, filled up with other words."""
    length, out = passages.shape[1], []
    for passage in passages.tolist():
        for kind, at in zip(random.integers(0, 3, edits), random.integers(0, length, edits)):
            passage[at:at + int(kind > 0)] = random.integers(1, 1 << 62, int(kind < 2)).tolist()
        out.append((passage + random.integers(1, 1 << 62, length).tolist())[:length])
    return np.array(out, np.uint64)


@functools.cache
def keys_needed(length: int, tolerance: float) -> int:
    """The number of keys that finds the target share of edited passages of this length."""
    random = np.random.default_rng(length)
    passages = random.integers(1, 1 << 62, (300, length)).astype(np.uint64)
    changed, keys = edited(passages, int(length * tolerance), random), 4 * WALK_KEYS
    while True:
        found = (sampled_keys(passages, keys) == sampled_keys(changed, keys)).any(axis=0).mean()
        if found >= RECALL or keys >= MOST_KEYS:
            return keys
        keys *= 2


def edit_distance(a: list[int], b: list[int]) -> int:
    """Fewest insertions, deletions and substitutions, with one bit per item of ``a``."""
    where: dict[int, int] = {}
    for k, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << k
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = full, 0, len(a)
    for x in b:
        same = where.get(x, 0) | down
        level = (((same & up) + up) ^ up) | same
        plus, minus = down | (full & ~(level | up)), up & level
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1 | 1) & full, (minus << 1) & full
        up, down = minus | (full & ~(same | plus)), plus & same
    return distance


def prepare_items(ids: list[int], texts: list[str], tolerance: float = TOLERANCE) -> dict[int, Items]:
    """Items by their number of words."""
    words, first, _ = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
    sizes, out = np.diff(first), {}
    for length in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == length)
        block = words[first[rows][:, None] + np.arange(length)]
        out[length] = Items(np.array(ids, np.int64)[rows], block, np.unique(_pairs(block)),
                            sampled_keys(block, keys_needed(length, tolerance)))
    return out


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(values.shape, bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _equal_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs of positions with equal keys, as ``left * len(right) + right``."""
    order = np.argsort(right, kind="stable")
    low, high = (np.searchsorted(right[order], left, side) for side in ("left", "right"))
    hits = np.flatnonzero(high > low)
    many = (high - low)[hits]
    at = np.repeat(low[hits] - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
    return np.repeat(hits, many) * len(right) + order[at]


class Windows(NamedTuple):
    """Windows of one length that may hold an item, with their documents and places."""
    doc_ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray


class PassageFinder:
    """Looks for the items in many texts at once."""

    def __init__(self, items: dict[int, Items], tolerance: float):
        self.items, self.tolerance = items, tolerance
        self.every = np.unique(np.concatenate([x.pairs for x in items.values()]))
        self.maybe = np.zeros(1 << 22, bool)  # cheap first test for membership in ``every``
        self.maybe[self.every & np.uint64((1 << 22) - 1)] = True

    def windows(self, doc_ids: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, Windows]]:
        """Windows that share enough word pairs with the items of their length."""
        words, first, at_byte = word_hashes(texts, ALPHANUMERIC)
        gap = int(max(self.items) * self.tolerance) + 1  # no match can bridge it
        text_of = np.repeat(np.arange(len(texts)), np.diff(first))
        line = np.zeros(len(words) + gap * len(texts) + max(self.items), np.uint64)
        place = np.arange(len(words)) + gap * text_of
        line[place] = words
        pairs = _pairs(line)
        known = self.maybe[pairs & np.uint64((1 << 22) - 1)]
        known[known] = _is_in(pairs[known], self.every)
        before = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
        char_at = None
        for length, items in self.items.items():
            least = length - 1 - 2 * int(length * self.tolerance)
            if least > 0:
                at = np.flatnonzero(before[length - 1:] - before[:len(before) - length + 1] >= least)
                keep = [_is_in(pairs[x[:, None] + np.arange(length - 1)], items.pairs).sum(axis=1) >= least
                        for x in np.array_split(at, len(at) // PAIRED_WINDOWS + 1)]
                at = at[np.concatenate(keep)]
            else:  # a single word
                at = np.flatnonzero(_is_in(line, np.unique(items.words)))
            at = at[line[at] != 0]
            if not len(at):
                continue
            if char_at is None:
                data, offsets = text_bytes(texts)
                data, at_byte, offsets = data[offsets[0]:offsets[-1]], at_byte - offsets[0], offsets - offsets[0]
                char_at = np.zeros(len(data) + 1, np.int32)
                np.cumsum((data & 0xC0) != 0x80, out=char_at[1:])
            begin = np.searchsorted(place, at)
            end = np.searchsorted(place, at + length) - 1
            stop = at_byte[end].copy()
            limit = offsets[text_of[end] + 1]
            while (open_ := (stop < limit) & (ALPHANUMERIC[data[np.minimum(stop, len(data) - 1)]] != 0)).any():
                stop += open_
            base = char_at[offsets[text_of[begin]]]
            yield length, Windows(doc_ids[text_of[begin]], char_at[at_byte[begin]] - base, char_at[stop] - base,
                                  line[at[:, None] + np.arange(length)])

    def matches(self, length: int, found: Windows) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Rows of the result: for each document and item, the window that agreed on most samples."""
        items, done = self.items[length], set()
        edits = int(length * self.tolerance)
        pairs, agreed = map(np.concatenate, zip(*[
            np.unique(np.concatenate([_equal_keys(a, b) + low * len(items.ids) for a, b in zip(
                sampled_keys(found.words[low:low + KEYED_WINDOWS], len(items.keys)), items.keys)]), return_counts=True)
            for low in range(0, len(found.words), KEYED_WINDOWS)]))
        pairs = pairs[np.argsort(-agreed, kind="stable")]  # a passage's best window comes first
        of_items = np.unique(_pairs(items.words) ^ mix(np.arange(1, len(items.ids) + 1, dtype=np.uint64))[:, None])
        for part in np.array_split(pairs, len(pairs) // PAIRED_WINDOWS + 1):
            windows, rows = np.divmod(part, len(items.ids))
            own = _is_in(_pairs(found.words[windows]) ^ mix(rows.astype(np.uint64) + np.uint64(1))[:, None], of_items)
            likely = own.sum(axis=1) >= length - 1 - 2 * edits
            for window, item in zip(windows[likely].tolist(), rows[likely].tolist()):
                key = int(found.doc_ids[window]), int(items.ids[item])
                if key in done:
                    continue
                distance = edit_distance(items.words[item].tolist(), found.words[window].tolist())
                if distance <= edits:
                    done.add(key)
                    yield *key, distance, length, int(found.starts[window]), int(found.ends[window])


def _passes(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Blocks of the benchmark of bounded size; one at a time is in the driver's memory."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("item_id is not null and text is not null").select(
            F.col("item_id").cast("long"), F.lower("text")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= PASS_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document and benchmark item that it holds.

    distance: word edits between the item and the window; start and end: the
    window's place in the lower-cased text, in code points, end exclusive.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where("doc_id is not null and text is not null") \
        .select(F.col("doc_id").cast("long"), F.lower("text"))

    def search(items: dict[int, Items]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(shared.value, tolerance)
            held: dict[int, list[Windows]] = {}

            def matched() -> Iterator[pa.RecordBatch]:
                for length, parts in held.items():
                    rows = list(finder.matches(length, Windows(*map(np.concatenate, zip(*parts)))))
                    if rows:
                        yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)],
                                              names=["doc_id", "item_id", "distance", "item_words", "start", "end"])
                held.clear()

            for batch in batches:
                for part in text_parts(batch):
                    for length, windows in finder.windows(part[0].to_numpy(zero_copy_only=False), part[1]):
                        held.setdefault(length, []).append(windows)
                    if sum(x.words.size for parts in held.values() for x in parts) > HELD_WORDS:
                        yield from matched()
            yield from matched()

        return texts.mapInArrow(find, SCHEMA)

    prepared = (prepare_items(ids, items, tolerance) for ids, items in _passes(benchmark))
    found = [search(items) for items in prepared if items]
    return functools.reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], SCHEMA)


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document, and where."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
