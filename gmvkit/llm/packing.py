"""Packing tokenized documents into sequences of fixed capacity by sums of squares.

Each document's token ids, with an end id, are cut into pieces of at most
``capacity`` tokens, the first of which takes the remainder.  A piece goes to
the open sequence (or a new one) that makes the sum of squared counts of open
sequences per residual gap smallest, which keeps all gap sizes in stock.
Large pieces go first, longest first; the small ones follow in random order,
which the rule needs to keep its stock.  Of a few bounds between large and
small, the one that needs the fewest sequences is taken.  Documents pack almost
without waste this way.  Only for lengths that leave the rule over 1% above the
fewest conceivable sequences are the loosest ones refilled by best fit.

Null texts are empty documents: their only token is the end id.  Repeated rows
and rows without id are packed as often as they occur.  An empty table gives an empty result, and
columns beyond the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gmvkit.llm.tables import read_table, staged
from gmvkit.llm.tokenize import REMEMBERED_WORDS, shared_encoder, tokenizer_definition
from gmvkit.session import ship_package

CAPACITY = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
#: Sequences, over the fewest that could hold all tokens, that are accepted without a refill.
WASTE = 1.01
#: Pieces packed together; a few open sequences per group stay unfilled.
GROUP_PIECES = 100_000


def cut_documents(docs: DataFrame, definition: str, end_id: int = END_ID,
                  capacity: int = CAPACITY, remember: int = REMEMBERED_WORDS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids (little-endian 32-bit).

    Remembering fewer words takes less of a worker's memory and more time.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, remember)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                rows = []
                part = batch.slice(low, 1000)
                for doc_id, text in zip(part[0].to_pylist(), part[1]):
                    ids = encoder.encode(text.as_py()) + end
                    total, at, piece = len(ids) // 4, 0, 0
                    stop = (total - 1) % capacity + 1
                    while at < total:
                        rows.append((doc_id, piece, at, stop - at, ids[4 * at:4 * stop]))
                        at, stop, piece = stop, stop + capacity, piece + 1
                if rows:
                    yield pa.record_batch([pa.array(x, t.type) for x, t in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def _fill(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence number of each piece, taken in the given order."""
    stock = np.zeros(capacity + 1, np.int64)  # open sequences per gap
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    chosen, used = np.empty(len(lengths), np.int64), 0
    for item, length in enumerate(lengths.tolist()):
        after = stock[:capacity - length]  # what is left of gaps length .. capacity-1
        change = 2 * (after - stock[length:capacity]) + 2
        if length < capacity:
            change[0] -= 2 * stock[0] + 1  # a full sequence has no gap to count
            change[stock[length:capacity] == 0] = np.iinfo(np.int64).max
        fresh = 2 * stock[capacity - length] + 1 if length < capacity else 0
        best = int(np.argmin(change)) if len(change) else 0
        if len(change) and change[best] <= fresh:
            number = open_at[best + length].pop()
            stock[best + length] -= 1
        else:
            number, best, used = used, capacity - length, used + 1
        if best:
            stock[best] += 1
            open_at[best].append(number)
        chosen[item] = number
    return chosen


def assign_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """A sequence number for each length, such that no sequence exceeds the capacity."""
    best, least = np.zeros(len(lengths), np.int64), -(-int(lengths.sum()) // capacity)
    longest, mixed = np.argsort(-lengths, kind="stable"), np.random.default_rng(7).permutation(len(lengths))
    for parts in (4, 3, 5) if len(lengths) else ():
        large = capacity // parts
        order = np.concatenate([longest[lengths[longest] > large], mixed[lengths[mixed] <= large]])
        trial = np.empty(len(lengths), np.int64)
        trial[order] = _fill(lengths[order], capacity)
        if parts == 4 or trial.max() < best.max():
            best = trial
        if best.max() + 1 == least:
            break
    return best if best.max(initial=-1) + 1 <= WASTE * least else _refilled(lengths, best, capacity)


def _refilled(lengths: np.ndarray, chosen: np.ndarray, capacity: int) -> np.ndarray:
    """Empty the loosest sequences and refill them by best fit, each time twice as many; keep what saves sequences."""
    order, total = np.argsort(-lengths, kind="stable"), int(chosen.max()) + 1
    by_gap = np.argsort(np.bincount(chosen, lengths, total), kind="stable")
    least, best, share = -(-int(lengths.sum()) // capacity), chosen, total // 8 + 1
    while best.max() + 1 > least and share < 2 * total:
        emptied = np.zeros(total, bool)
        emptied[by_gap[:share]] = True
        items = order[emptied[chosen[order]]]
        trial = (np.cumsum(~emptied) - 1)[chosen]
        trial[items] = total - int(emptied.sum()) + _best_fit(lengths[items], capacity)
        if trial.max() < best.max():
            best = trial
        share *= 2
    return best


def _best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence numbers where each length goes to the smallest gap that holds it."""
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    stock = np.zeros(capacity + 1, bool)
    chosen, used = np.empty(len(lengths), np.int64), 0
    for item, length in enumerate(lengths.tolist()):
        gap = length + int(np.argmax(stock[length:]))
        if stock[gap]:
            number = open_at[gap].pop()
            stock[gap] = bool(open_at[gap])
        else:
            number, gap, used = used, capacity, used + 1
        open_at[gap - length].append(number)
        stock[gap - length] = gap > length
        chosen[item] = number
    return chosen


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces.

    Pieces are dealt at random into groups that are packed side by side, so no
    task grows with the corpus.  All columns ride along; one group of about
    ``group_pieces`` rows must fit in a task's memory.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        if "ids" in rows.column_names:  # such groups are large: give them the memory of remembered words
            shared_encoder.cache_clear()
        rows = rows.drop_columns("_group").sort_by([(c, "ascending") for c in ("doc_id", "piece", "length")])
        lengths = rows["length"].to_numpy()
        chosen = assign_sequences(lengths, capacity)
        order = np.argsort(chosen, kind="stable")
        filled, offsets = np.cumsum(lengths[order]) - lengths[order], np.empty(len(order), np.int64)
        opens = np.flatnonzero(np.r_[True, np.diff(chosen[order]) != 0])
        offsets[order] = filled - np.repeat(filled[opens], np.diff(np.r_[opens, len(order)]))
        return rows.append_column("sequence_id", pa.array((key[0].as_py() << 40) + chosen)) \
            .append_column("offset", pa.array(offsets))

    ship_package(pieces.sparkSession)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack, schema)


def packed_sequences(docs: DataFrame, definition: str) -> DataFrame:
    """Every piece with its ids and its place in a sequence."""
    pieces = cut_documents(docs, definition, remember=REMEMBERED_WORDS // 3)
    return pack_pieces(staged(pieces, "pieces"), group_pieces=GROUP_PIECES // 10)


def packed_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with the checksum of its ids."""
    pieces = cut_documents(read_table(spark, data_dir, "documents"), tokenizer_definition(TOKENIZER, tokenizer_dir))
    pieces = staged(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack_pieces(pieces)
