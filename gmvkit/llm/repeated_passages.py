"""Removing passages that an earlier document already holds, by a depth-limited radix sort of suffixes.

Every byte covered by a ``WIDTH``-byte string that also starts in a document
with a smaller id goes; matches never cross documents.  Which strings are
equal comes from sorting all suffixes by digits, most significant first, no
deeper than ``WIDTH`` bytes:

1. The first digit of a suffix is the smallest hash of the ``GRAM``-byte strings
   in its first ``WIDTH`` bytes.  Equal strings have equal digits and most
   neighbours share theirs, so a run of suffixes needs one digit.  Suffixes
   whose digit occurs in a single document are done.
2. The others are sent by that digit, each run as one short text, and sorted
   by eight bytes a pass.  Groups within one document drop out after each
   pass; what is left at the end are exactly the repeated strings.

Documents are kept in blocks of a few megabytes in the shared folder, so only
digits and repeated runs are shuffled.  Within a block, equal runs are sent
once, which keeps very common passages small.

Null texts are empty.  Documents with equal ids do not cut one another; those
without id come after all others.  An empty table gives an empty result, and
columns beyond the id and the text are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gmvkit.llm.files import locate
from gmvkit.llm.tables import read_table, staged
from gmvkit.llm.words import mix
from gmvkit.session import new_work_dir, ship_package

WIDTH = 50
GRAM = 20
#: Text per stored block and per sorted bucket, in bytes: bounds the memory of a task, not the text length.
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
STEP = 1 << 20
_SPAN = WIDTH - GRAM + 1
_LAST = np.iinfo(np.int64).max
_NONE = np.uint64(_LAST)
_BASES = [np.uint64(b) for b in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` = 16 + 4 bytes from each position on."""
    row = data.astype(np.uint64)
    rows = {}
    for base, size in zip(_BASES, (1, 2, 4, 8)):
        rows[size] = row
        row = row[:-size] * base + row[size:]
    return mix(row[:-4] * _BASES[4] + rows[4][16:])


def digit_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with one first digit: start, count, digit, and a hash of the whole run."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    crossing = np.unique((ends[:, None] - np.arange(1, WIDTH)).ravel()) if len(ends) else ends
    for low in range(0, len(data) - WIDTH + 1, STEP):
        gram = _grams(data[low:low + STEP + WIDTH - 1])
        least = gram
        for shift in (1, 2, 4, 8, _SPAN - 16):
            least = np.minimum(least[:-shift], least[shift:])
        least = least >> np.uint64(1)
        least[crossing[np.searchsorted(crossing, low):np.searchsorted(crossing, low + len(least))] - low] = _NONE
        start = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
        count = np.diff(np.r_[start, len(least)])
        start, count = start[least[start] != _NONE], count[least[start] != _NONE]
        pieces = -(-count // _SPAN)
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(start, pieces) + part * _SPAN
        count = np.minimum(np.repeat(count, pieces) - part * _SPAN, _SPAN)
        end = start + count + WIDTH - 1
        whole = count.astype(np.uint64)
        for at in (start, start + GRAM, start + WIDTH - GRAM, end - _SPAN + 1, end - GRAM):
            whole = mix(whole * _BASES[0] + gram[at])
        found.append((start + low, count, least[start], whole))
    return tuple(np.concatenate(x) for x in zip(*found))


def _several(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each key occurs with more than one owner."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[heads, len(keys)])
    result = np.empty(len(keys), bool)
    result[order] = np.repeat(owners[heads] != owners[heads + sizes - 1], sizes)
    return result


def smallest_owner(text: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each ``WIDTH``-byte string of ``text``, the smallest owner of an equal one, by eight bytes a pass."""
    words = np.ndarray(max(0, len(text) - 7), "<u8", text.tobytes(), strides=(1,))
    result, left = owners.copy(), np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for depth in (*range(0, WIDTH - 8, 8), WIDTH - 8):
        if not len(left):
            break
        word = words[starts[left] + depth]
        order = np.lexsort((word, group)) if depth else np.argsort(word)
        left, group, word = left[order], group[order], word[order]
        heads = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (word[1:] != word[:-1])])
        sizes, own = np.diff(np.r_[heads, len(left)]), owners[left]
        least = np.minimum.reduceat(own, heads)
        mixed = np.repeat(least != np.maximum.reduceat(own, heads), sizes)
        left, group = left[mixed], np.repeat(np.arange(len(heads)), sizes)[mixed]
    if len(left):
        result[left] = least[group]
    return result


def _numbers(parts: list[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def _read_block(folder: str, block: str) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Ids as given and with a number for null, the joined texts, and where each ends."""
    system, root = locate(folder)
    with system.open_input_file(f"{root}/{block}") as file:
        table = pa.ipc.open_stream(file).read_all().combine_chunks()
    ids, texts = table["doc_id"].combine_chunks(), table["text"].combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return ids, ids.fill_null(_LAST).to_numpy(), data, offsets[1:] - offsets[0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Documents in tables of about ``BLOCK_BYTES``."""
    held, size = [], 0
    for batch in batches:
        texts = batch[1].cast(pa.large_binary()).fill_null(b"")
        ends = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False))
        low = 0
        while low < len(texts):
            high = int(np.searchsorted(ends, (ends[low - 1] if low else 0) + BLOCK_BYTES - size)) + 1
            held.append(pa.table({"doc_id": batch[0][low:high], "text": texts[low:high]}))
            size += held[-1]["text"].nbytes
            low = high
            if size >= BLOCK_BYTES:
                yield pa.concat_tables(held)
                held, size = [], 0
    if held:
        yield pa.concat_tables(held)


def _store_blocks(docs: DataFrame, folder: str, buckets: int) -> DataFrame:
    """Write the documents in blocks; return each block's distinct first digits by bucket."""
    schema = pa.schema([("bucket", pa.int32()), ("block", pa.string()), ("digits", pa.binary())])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = locate(folder)
        system.create_dir(root, recursive=True)
        for table in _blocks(batches):
            block = uuid.uuid4().hex  # a repeated task writes new files; only the stored rows count
            with system.open_output_stream(f"{root}/{block}") as file, \
                    pa.ipc.new_stream(file, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table)
            _, _, data, ends = _read_block(folder, block)
            digits = np.unique(digit_runs(data, ends)[2] % np.uint64(buckets << 32))
            home = digits % np.uint64(buckets)
            order = np.argsort(home, kind="stable")
            digits, cuts = digits[order], np.searchsorted(home[order], np.arange(buckets + 1, dtype=np.uint64))
            digits = (digits // np.uint64(buckets)).astype("<u4")  # the bucket has the rest
            rows = [(b, digits[cuts[b]:cuts[b + 1]].tobytes()) for b in np.flatnonzero(np.diff(cuts)).tolist()] or [(0, b"")]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([block] * len(rows)),
                                   pa.array([r[1] for r in rows], pa.binary())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        store, "bucket int, block string, digits binary")


def _shared_digits(rows: pa.Table) -> pa.Table:
    """The digits of one bucket that several blocks hold, for each of them."""
    parts = [np.frombuffer(x, "<u4") for x in rows["digits"].to_pylist()]
    shared = _several(np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(x) for x in parts]))
    cuts = np.cumsum([len(x) for x in parts])[:-1]
    kept = [x[s].tobytes() for x, s in zip(parts, np.split(shared, cuts))]
    return pa.table({"bucket": rows["bucket"], "block": rows["block"], "digits": pa.array(kept, pa.binary())})


_RUNS = "bucket int, block string, text binary, counts binary, owners binary, repeats binary, starts binary, removed binary"


def _send_runs(blocks: DataFrame, folder: str, buckets: int) -> DataFrame:
    """The runs of each block whose digit several documents hold, by bucket; equal ones once, with all their places.

    Runs of later documents of the block are already known to repeat; they are in ``removed``.
    """
    schema = pa.schema([("bucket", pa.int32()), ("block", pa.string())] + [(x, pa.binary()) for x in (
        "text", "counts", "owners", "repeats", "starts", "removed")])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, shared in ((r["block"], r["shared"]) for batch in batches for r in batch.to_pylist()):
            _, ids, data, ends = _read_block(folder, block)
            start, count, digit, whole = digit_runs(data, ends)
            digit %= np.uint64(buckets << 32)
            shared = [np.frombuffer(s["digits"], "<u4") * np.uint64(buckets) + np.uint64(s["bucket"]) for s in shared]
            owner = ids[np.searchsorted(ends, start, "right")]
            chosen = np.isin(digit, np.concatenate(shared)) | _several(digit, owner)
            order = np.flatnonzero(chosen)
            order = order[np.lexsort((start[order], owner[order], whole[order], digit[order] % np.uint64(buckets)))]
            start, count, owner, whole = start[order], count[order], owner[order], whole[order]
            home = (digit[order] % np.uint64(buckets)).astype(np.int64)
            new = np.r_[True, (whole[1:] != whole[:-1]) | (home[1:] != home[:-1])][:len(order)]
            run = np.cumsum(new) - 1
            first = owner == owner[new][run] if len(run) else np.zeros(0, bool)
            removed = np.stack([start[~first], count[~first]], 1).astype("<i8").tobytes()
            rows = [(int(block[:8], 16) % buckets, b"", b"", b"", b"", b"", removed)]
            start, run, repeats = start[first], run[first], np.bincount(run[first], minlength=int(new.sum()))
            heads, count, owner, home = np.cumsum(repeats) - repeats, count[new], owner[new], home[new]
            for b in np.unique(home).tolist():
                low, high = np.searchsorted(home, [b, b + 1])
                sizes = count[low:high] + WIDTH - 1
                at = np.repeat(start[heads[low:high]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                rows.append((b, data[at].tobytes(), count[low:high].astype("u1").tobytes(), owner[low:high].tobytes(),
                             repeats[low:high].astype("<i4").tobytes(),
                             start[heads[low]:heads[high - 1] + repeats[high - 1]].astype("<i8").tobytes(), b""))
            columns = list(zip(*rows))
            yield pa.record_batch([pa.array(columns[0], pa.int32()), pa.array([block] * len(rows))]
                                  + [pa.array(x, pa.binary()) for x in columns[1:]], schema=schema)

    return blocks.mapInArrow(send, _RUNS)


def _repeated_runs(rows: pa.Table) -> pa.Table:
    """Sort one bucket's suffixes; return (start, count) of those that an earlier document holds, by block."""
    parts = rows.to_pylist()
    text = _numbers([r["text"] for r in parts], "u1")
    counts = _numbers([r["counts"] for r in parts], "u1").astype(np.int64)
    owners = _numbers([r["owners"] for r in parts], "<i8")
    repeats = _numbers([r["repeats"] for r in parts], "<i4").astype(np.int64)
    starts = _numbers([r["starts"] for r in parts], "<i8")
    sizes, windows = counts + WIDTH - 1, np.cumsum(counts)
    run = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(run)) - (windows - counts)[run]
    again = smallest_owner(text, (np.cumsum(sizes) - sizes)[run] + inside, owners[run]) < owners[run]
    # neighbours in a run that both repeat become one entry, for each place of the run
    head = np.flatnonzero(again & (~np.r_[False, again[:-1]][:len(again)] | (inside == 0)))
    tail = np.flatnonzero(again & (~np.r_[again[1:], False][:len(again)] | (inside == counts[run] - 1)))
    places = repeats[run[head]]
    entry = np.repeat(np.arange(len(head)), places)
    place = np.arange(len(entry)) - (np.cumsum(places) - places)[entry] + (np.cumsum(repeats) - repeats)[run[head]][entry]
    found = np.stack([starts[place] + inside[head][entry], (tail - head + 1)[entry]], 1).astype("<i8")
    per_part = np.cumsum([len(r["starts"]) // 8 for r in parts])
    owner_part, results = np.searchsorted(per_part, place, "right"), []
    order = np.argsort(owner_part, kind="stable")
    cuts = np.searchsorted(owner_part[order], np.arange(len(parts) + 1))
    for k, r in enumerate(parts):
        results.append(r["removed"] + found[order[cuts[k]:cuts[k + 1]]].tobytes())
    return pa.table({"block": rows["block"], "removed": pa.array(results, pa.binary())})


def _cut_blocks(blocks: DataFrame, folder: str) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, removed in ((r["block"], r["removed"]) for batch in batches for r in batch.to_pylist()):
            ids, _, data, ends = _read_block(folder, block)
            spans = _numbers(removed, "<i8").reshape(-1, 2)
            change = np.bincount(spans[:, 0], minlength=len(data) + 1) \
                - np.bincount(spans.sum(1) + WIDTH - 1, minlength=len(data) + 1)
            gone = np.cumsum(change[:len(data)]) > 0
            begins = np.r_[0, ends[:-1]]
            opening = gone & ~np.r_[False, gone[:-1]][:len(gone)]
            opening[begins[begins < len(data)]] = gone[begins[begins < len(data)]]
            lost, opened = np.r_[0, np.cumsum(gone)], np.r_[0, np.cumsum(opening)]
            kept = [(data[a:b] if lost[a] == lost[b] else data[a:b][~gone[a:b]]).tobytes()
                    for a, b in zip(begins.tolist(), ends.tolist())]
            yield pa.record_batch([ids, pa.array(ends - begins), pa.array(lost[ends] - lost[begins]),
                                   pa.array(opened[ends] - opened[begins]), pa.array(kept, pa.binary())], schema=schema)

    return blocks.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document's UTF-8 bytes without the passages of earlier documents: doc_id, n_bytes, n_removed, n_spans, kept."""
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets, folder = 1 + size // BUCKET_BYTES, new_work_dir(docs.sparkSession, "text-blocks")
    digits = staged(_store_blocks(docs, folder, buckets), "first-digits")
    shared = digits.groupBy("bucket").applyInArrow(_shared_digits, "bucket int, block string, digits binary")
    runs = _send_runs(shared.groupBy("block").agg(
        F.collect_list(F.struct("bucket", "digits")).alias("shared")), folder, buckets)
    repeated = runs.groupBy("bucket").applyInArrow(_repeated_runs, "block string, removed binary")
    return _cut_blocks(repeated.groupBy("block").agg(F.collect_list("removed").alias("removed")), folder)


def unique_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left."""
    return without_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
