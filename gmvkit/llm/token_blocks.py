"""Token-id files coded with a static range asymmetric numeral system (rANS).

A folder holds one frequency table shared by all files, and shards in ascending
document order.  A shard is a row of independent blocks of whole documents.
Each block codes its ids in many interleaved lanes; every ``SEGMENT_STEPS``
steps it keeps a checkpoint (lane states and stream position) and a CRC-32 of
the ids that follow, so blocks, and segments within one, decode in parallel.

Null texts are empty documents that hold the end id alone, null document ids
come back as null and sort first, repeated rows are stored as often as they
occur, and an empty table gives no shards and an empty result.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from gmvkit.llm.files import SharedWriter, locate
from gmvkit.llm.tables import read_table, staged
from gmvkit.llm.tokenize import shared_encoder, tokenizer_definition
from gmvkit.session import new_work_dir, ship_package

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SCALE_BITS = 20
LANES = 2048
SEGMENT_STEPS = 128
READ_BLOCKS = 4
BLOCK_TOKENS = 1 << 20
NO_ID = np.iinfo(np.int64).min

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEADER = struct.Struct("<4sIQIQ")  # mark, documents, ids, segments, words
_MARK = b"RANB"


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**SCALE_BITS, at least 1 for every id that occurs."""
    total, present = int(counts.sum()), counts > 0
    spare = (1 << SCALE_BITS) - int(present.sum())
    out = present + (counts.astype(np.float64) * spare / max(total, 1)).astype(np.int64)
    if total:
        out[np.argmax(out)] += (1 << SCALE_BITS) - int(out.sum())
    return out.astype(np.uint64)


class Coder:
    """Encodes and decodes blocks of ids under one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.below = np.concatenate([[0], np.cumsum(self.frequency)[:-1]]).astype(np.uint64)
        self._id_at: np.ndarray | None = None

    def encode(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
        bits = np.uint64(SCALE_BITS)
        state = np.full(LANES, _LOW, np.uint64)
        chunks, points, words = [], [], 0
        steps = -(-len(ids) // LANES)
        for step in range(steps - 1, -1, -1):
            part = ids[step * LANES:(step + 1) * LANES]
            frequency, old = self.frequency[part], state[:len(part)]
            full = old >= frequency << np.uint64(63 - SCALE_BITS)
            out = old[full].astype("<u4")
            chunks.append(out)
            words += len(out)
            old = np.where(full, old >> _WORD, old)
            whole = old // frequency
            state[:len(part)] = (whole << bits) + (old - whole * frequency) + self.below[part]
            if step % SEGMENT_STEPS == 0:
                crc = zlib.crc32(ids[step * LANES:(step + SEGMENT_STEPS) * LANES].astype("<u4").tobytes())
                points.append(struct.pack("<QI", words, crc) + state.astype("<u8").tobytes())
        head = _HEADER.pack(_MARK, len(doc_ids), len(ids), len(points), words)
        return b"".join([head, doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(),
                         *points[::-1], *(x.tobytes() for x in chunks[::-1])])

    def decode(self, block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document ids, lengths and all token ids of a block."""
        mark, documents, count, segments, words = _HEADER.unpack_from(block)
        if mark != _MARK:
            raise ValueError("not a block of coded token ids")
        at = _HEADER.size
        doc_ids = np.frombuffer(block, "<i8", documents, at)
        lengths = np.frombuffer(block, "<i8", documents, at + 8 * documents)
        points = at + 16 * documents
        stream = np.frombuffer(block, "<u4", words, points + segments * (12 + 8 * LANES))
        ids = np.empty(count, np.uint32)
        for segment in range(segments):
            low = segment * SEGMENT_STEPS * LANES
            part = ids[low:low + SEGMENT_STEPS * LANES]
            self.decode_segment(block, points + segment * (12 + 8 * LANES), stream, part)
        return doc_ids, lengths, ids

    def decode_segment(self, block: bytes, point: int, stream: np.ndarray, out: np.ndarray) -> None:
        """Decode from one checkpoint into ``out`` and verify the checksum."""
        if self._id_at is None:
            self._id_at = np.repeat(np.arange(len(self.frequency), dtype=np.uint32),
                                    self.frequency.astype(np.int64))
        left, crc = struct.unpack_from("<QI", block, point)
        state = np.frombuffer(block, "<u8", LANES, point + 12).astype(np.uint64)
        at, mask, bits = len(stream) - left, np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
        for low in range(0, len(out), LANES):
            old = state[:min(LANES, len(out) - low)]
            slot = old & mask
            ids = self._id_at[slot]
            out[low:low + LANES] = ids
            new = self.frequency[ids] * (old >> bits) + slot - self.below[ids]
            need = np.flatnonzero(new < _LOW)
            new[need] = (new[need] << _WORD) | stream[at:at + len(need)]
            at += len(need)
            state[:len(new)] = new
        if zlib.crc32(out.astype("<u4").tobytes()) != crc:
            raise ValueError("a block of coded token ids is damaged")


def encode_documents(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every document with its end id; ids are zstd-packed 32-bit integers.

    Each task adds a last row without ``n_tokens`` whose ``counts`` tell how often it saw each id.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary(),
                        "counts": pa.list_(pa.int64())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = shared_encoder(shared.value), np.zeros(0, np.int64)
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                ids = [encoder.encode(x.as_py()) + end for x in part[1]]
                found = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(total))
                found[:len(total)] += total
                total = found
                yield pa.record_batch([part[0], pa.array([len(x) // 4 for x in ids], pa.int64()),
                                       pa.array([pa.compress(x, "zstd", asbytes=True) for x in ids], pa.binary()),
                                       pa.nulls(len(ids), pa.list_(pa.int64()))], schema=schema)
        yield pa.record_batch([pa.array([x], f.type) for x, f in zip([None, None, None, total], schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary, counts array<long>")


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for size, data in zip(batch["n_tokens"].to_pylist(), batch["ids"]):
        yield np.frombuffer(pa.decompress(data.as_buffer(), 4 * size, "zstd"), "<u4")


def token_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs; as long as the vocabulary, whatever the corpus."""
    rows = encoded.where("n_tokens is null").select(F.posexplode("counts").alias("id", "n")).where("n > 0") \
        .groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    out[rows["id"].to_numpy(np.int64)] = rows["n"]
    return out


def write_token_files(encoded: DataFrame, folder: str) -> DataFrame:
    """Write shards in ascending doc_id order; returns the stored index of their blocks."""
    spark = encoded.sparkSession
    ship_package(spark)
    frequencies = scaled_frequencies(token_counts(encoded))
    table = SharedWriter(folder, "frequencies.u32")
    table.write(frequencies.astype("<u4").tobytes())
    table.close()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name, coder, file, index = f"shard-{shard:06d}.ran", Coder(frequencies), None, []
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def flush() -> None:
            nonlocal held, size, file
            file = file or SharedWriter(folder, name)
            block = coder.encode(np.array([x for x, _ in held], np.int64),
                                 np.array([len(x) for _, x in held], np.int64), np.concatenate([x for _, x in held]))
            index.append((shard, name, file.write(block), len(block), size))
            held, size = [], 0

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _unpacked(batch)):
                held.append((NO_ID if doc_id is None else doc_id, ids))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    flush()
        if held:
            flush()
        if file:
            file.close()
            yield pa.record_batch([pa.array(x) for x in zip(*index)],
                                  names=["shard", "file", "offset", "bytes", "tokens"])

    ordered = encoded.where("n_tokens is not null").drop("counts").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(ordered.mapInArrow(write, "shard long, file string, offset long, bytes long, tokens long"),
                  "token-index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every stored document, decoded block by block."""
    shards = index.groupBy("shard").agg(F.sum("tokens").alias("size"))  # a row per file
    before = shards.withColumn("before", F.sum("size").over(W.orderBy("shard")) - F.col("size")).drop("size")
    within = W.partitionBy("shard").orderBy("offset")
    blocks = index.withColumn("within", F.sum("tokens").over(within) - F.col("tokens")).join(before, "shard") \
        .select("file", "offset", "bytes", (F.col("before") + F.col("within")).alias("start"))
    tasks = max(1, min(-(-index.count() // READ_BLOCKS), 100_000))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = locate(folder)
        coder = None
        for batch in batches:
            for row in batch.to_pylist():
                if coder is None:
                    with system.open_input_stream(f"{root}/frequencies.u32") as file:
                        coder = Coder(np.frombuffer(file.read(), "<u4"))
                with system.open_input_file(f"{root}/{row['file']}") as file:
                    doc_ids, lengths, ids = coder.decode(file.read_at(row["bytes"], row["offset"]))
                ends = np.cumsum(lengths)
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                bounds = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64).tobytes())
                texts = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, bounds, data])
                yield pa.record_batch([pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(row["start"] + ends - lengths),
                                       pa.array(lengths), texts.cast(pa.binary())],
                                      names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store all documents' token ids and return what the files hold for each."""
    definition = tokenizer_definition(TOKENIZER, tokenizer_dir)
    encoded = staged(encode_documents(read_table(spark, data_dir, "documents"), definition), "token-ids")
    folder = new_work_dir(spark, "token-files")
    return read_token_files(write_token_files(encoded, folder), folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
