"""Near-duplicate groups by b-bit MinHash over word shingles.

1. Every document's set of distinct shingles is sketched by ``HASHES`` minima.
   Documents with equal sets form one class, which one member represents.
2. Runs of ``ROWS`` minima are band keys; representatives that share a band are
   candidates.  Two low bits of every minimum, packed into longs, give a
   collision-corrected similarity by bit counts, which discards clear misses.
   A parity map of the whole set then gives a lower bound of the number of
   shingles that only one of two sets has, which discards more, but no link.
3. The rest is confirmed on full shingle sets, and links are joined to groups.

Within a band, members are first compared to one centre instead of to each
other.  Members that are then still in different groups are compared around
other centres and finally with one another, so no link between groups is lost.

Null and blank texts have no shingles and are linked with nothing.  A text with
fewer words than a shingle is one shingle.  Rows with a null doc_id are their
own group.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gmvkit.llm.components import connected_components
from gmvkit.llm.lookups import rows_among, rows_without
from gmvkit.llm.tables import read_table, settled, staged
from gmvkit.llm.words import shingle_hashes, word_hashes
from gmvkit.session import ship_package

HASHES, ROWS = 256, 6
BITS = 2
#: A pair at the wanted similarity is estimated lower than this much below it once in millions.
MARGIN = 0.17
#: Candidate pairs per document up to which all members of a band are compared directly.
DIRECT_PAIRS = 4

#: Longs in a set's parity map.
MAP_LONGS = 16

_LANES = 64 // BITS


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin."""
    shingles, starts = shingle_hashes(*word_hashes(texts)[:2], width)
    sets = [np.unique(shingles[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    return (np.concatenate(sets) if sets else shingles), np.concatenate([[0], np.cumsum([len(x) for x in sets])])


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.slice(low, rows)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, key_a and key_b (hashes of the whole set), bands, bits and parity (arrays of longs)."""
    ship_package(docs.sparkSession)
    bands = HASHES // ROWS

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(20_011)
        factors = random.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = random.integers(0, 1 << 32, HASHES, np.uint64).astype(np.uint32)
        folds = random.integers(0, 1 << 63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        for part in _parts(batches):
            values, starts = _distinct_shingles(part[1], width)
            sizes = np.diff(starts)
            some = np.flatnonzero(sizes)
            first, minima = starts[:-1][some], np.empty((HASHES, len(some)), np.uint32)
            keys = np.zeros((2, len(part)), np.int64)
            if len(some):
                short = (values >> np.uint64(32)).astype(np.uint32)
                hashed = np.empty_like(short)
                for k in range(HASHES):
                    np.multiply(short, factors[k], out=hashed)
                    np.add(hashed, shifts[k], out=hashed)
                    np.minimum.reduceat(hashed, first, out=minima[k])
                keys[0, some] = np.add.reduceat(values, first).view(np.int64)
                keys[1, some] = np.add.reduceat((values ^ (values >> np.uint64(29))) * folds[0], first).view(np.int64)
            band = np.zeros((len(some), bands), np.uint64)
            for k in range(ROWS):
                band = (band + minima[k:bands * ROWS:ROWS].T) * folds[k]
                band ^= band >> np.uint64(31)
            band += np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            low = ((minima * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).T.astype(np.uint64)
            packed = np.zeros((len(some), HASHES // _LANES), np.uint64)
            for lane in range(_LANES):
                packed |= low[:, lane::_LANES] << np.uint64(BITS * lane)

            # each bit: whether an odd number of the set's shingles falls on it
            size = 64 * MAP_LONGS
            place = np.repeat(np.arange(len(part)) * size, sizes) + (values >> np.uint64(13)).astype(np.int64) % size
            odd = np.bincount(place, minlength=len(part) * size).reshape(-1, size)[some] % 2
            parity = np.packbits(odd.astype(bool), axis=1).view(np.int64)

            def lists(rows: np.ndarray) -> pa.Array:
                bounds = np.zeros(len(part) + 1, np.int32)
                bounds[1:] = np.cumsum(np.where(sizes > 0, rows.shape[1], 0))
                return pa.ListArray.from_arrays(bounds, rows.reshape(-1).view(np.int64))

            yield pa.record_batch([part[0], pa.array(sizes), pa.array(keys[0]), pa.array(keys[1]), lists(band), lists(packed),
                                   lists(parity)],
                                  names=["doc_id", "n_shingles", "key_a", "key_b", "bands", "bits", "parity"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        make, "doc_id long, n_shingles long, key_a long, key_b long, "
              "bands array<long>, bits array<long>, parity array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and its whole set of shingles."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            values, starts = _distinct_shingles(part[1], width)
            yield pa.record_batch([part[0], pa.ListArray.from_arrays(starts.astype(np.int32), values.view(np.int64))],
                                  names=["id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        make, "id long, shingles array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from packed low bits, corrected for chance agreement."""
    lanes = int("01" * _LANES, 2)
    differ = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda n, x: n + F.bit_count(
        x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(lanes))))
    chance = 1 / (1 << BITS)
    return (1 - differ / HASHES - chance) / (1 - chance)


def may_link(a: str, b: str, percent: int) -> Column:
    """False only for two sets (aliases with n_shingles and parity) that differ in too many shingles to be linked."""
    differ = F.aggregate(F.zip_with(f"{a}.parity", f"{b}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda n, x: n + x)
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (low, high), a stored table, whose full sets are similar enough."""
    wanted = staged(pairs.select(F.explode(F.array("low", "high")).alias("doc_id")).distinct(), "compared")
    sets = staged(shingle_sets(rows_among(docs, wanted, "doc_id"), width), "shingle-sets")
    both = pairs.join(sets.toDF("low", "a"), "low").join(sets.toDF("high", "b"), "high")
    shared = F.size(F.array_intersect("a", "b"))
    return both.withColumn("shared", shared) \
        .where(100 * F.col("shared") >= percent * (F.size("a") + F.size("b") - F.col("shared"))).select("low", "high")


def _shared_bands(classes: DataFrame) -> DataFrame:
    """id, band and popularity of every class for the bands that it shares with another one.

    The member that shares most bands with others is most likely the text they were copied from.
    """
    members = classes.select("id", F.explode("bands").alias("band"))
    shared = members.withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1")
    return shared.select("id", "band", F.sum("n").over(Window.partitionBy("id")).alias("popularity"))


def similar_links(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (low, high) between class representatives that connect every group.

    Sketches and full sets are large, so they only meet rows that are still to be compared.
    """
    members = staged(_shared_bands(classes).withColumn("part", F.col("id")), "shared-bands")
    compared = ["n_shingles", "bits", "parity"]
    sketches = staged(rows_among(classes.select("id", *compared), members, "id"), "compared")
    limit = DIRECT_PAIRS * max(classes.count(), 1000)
    likely = may_link("m", "c", percent) & (estimated_similarity(F.col("m.bits"), F.col("c.bits")) >= percent / 100 - MARGIN)
    links, turn, left = None, 0, None
    while True:
        parts = members.groupBy("band", "part").agg(F.count("*").alias("n"))
        open_bands = parts.groupBy("band").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"), F.count("*").alias("parts")).where("parts > 1")
        open_bands = staged(open_bands.select("band", ((F.col("n") * F.col("n") - F.col("same")) / 2).alias("pairs")), "open-bands")
        total = open_bands.agg(F.sum("pairs")).first()[0] or 0
        if not total:
            break
        live = members.join(open_bands.select("band"), "band")
        direct = turn > 0 and (total <= limit or total > 0.8 * left)
        ends = F.least("m.id", "c.id").alias("low"), F.greatest("m.id", "c.id").alias("high")
        if direct:  # a large band has many pairs, so they are judged where they are made
            live = live.join(sketches, "id").select("band", "id", "part", *compared)
            pairs = live.alias("m").join(live.alias("c"), "band") \
                .where((F.col("m.part") < F.col("c.part")) & likely).select(*ends)
        else:  # another centre each turn
            rank = -F.col("popularity") if turn == 0 else F.xxhash64("id", "band", F.lit(turn))
            centres = live.groupBy("band").agg(F.min(F.struct(rank.alias("rank"), "id", "part")).alias("c")) \
                .select("band", "c.id", "c.part")
            pairs = live.alias("m").join(centres.alias("c"), "band").where("m.part != c.part").select(*ends).distinct()
            pairs = pairs.join(sketches.alias("m"), F.col("low") == F.col("m.id")) \
                .join(sketches.alias("c"), F.col("high") == F.col("c.id")).where(likely).select("low", "high")
        found = settled(lambda: _confirmed(staged(pairs.distinct(), "candidates"), docs, width, percent), "links")
        links = found if links is None else links.unionByName(found)
        if direct:
            break
        groups = settled(lambda: connected_components(links), "groups")
        members = staged(members.drop("part").join(groups, "id", "left").select(
            "id", "band", "popularity", F.coalesce("component", "id").alias("part")), "shared-bands")
        turn, left = turn + 1, total
    return links if links is not None else members.select(F.col("id").alias("low"), F.col("id").alias("high")).limit(0)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Texts are linked when their sets of ``width``-word shingles overlap by at
    least ``percent`` percent of their union.
    """
    sketches = staged(sketch(docs, width).withColumn("row", F.monotonically_increasing_id()), "sketches")
    key = ["n_shingles", "key_a", "key_b"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = staged(filled.groupBy(*key).agg(F.min(F.struct("doc_id", "row")).alias("first"))
                     .select(*key, F.col("first.doc_id").alias("id"), "first.row"), "classes")
    copies = staged(filled.select("row").join(classes.select("row"), "row", "left_anti"), "copies")
    firsts = rows_without(filled, copies, "row").withColumnRenamed("doc_id", "id")
    groups = settled(lambda: connected_components(similar_links(docs, firsts, width, percent)), "groups")
    named = classes.select(*key, "id").join(groups, "id", "left").select(
        *key, F.coalesce("component", "id").alias("component_id"))
    return sketches.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def document_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group over two-word shingles, and whether it stays."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), width=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
