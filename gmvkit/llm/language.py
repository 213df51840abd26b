"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent runs of one to three characters of a text in
falling order; letters count in lower case and everything between words as one
blank.  A document gets the language whose profile is nearest by out-of-place
distance: the sum of rank differences, with the full profile length for each
n-gram that the language's profile lacks.

Null texts and texts without letters are ``und`` with score 0, as is everything
when there is nothing to learn from.  Ties go to the alphabetically first
language, and equally frequent n-grams are ranked by their characters.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from gmvkit.llm.tables import read_table
from gmvkit.session import ship_package

PROFILE_LENGTH = 300
#: Labelled documents per language that profiles are learned from, on average.
SAMPLE_PER_LANGUAGE = 2000
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """True for the code points of letters."""
    return np.fromiter((chr(x).isalpha() for x in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, as numbers that sort like their characters, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    if len(codes) < 3:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    pairs = codes[:-1] << np.uint64(42) | codes[1:] << np.uint64(21)
    return np.unique(np.concatenate([codes[codes != 0] << np.uint64(42), pairs, pairs[:-1] | codes[2:]]),
                     return_counts=True)


def top_ngrams(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The profile: n-grams in falling order of frequency."""
    if len(counts) > PROFILE_LENGTH:
        some = counts >= -np.partition(-counts, PROFILE_LENGTH - 1)[PROFILE_LENGTH - 1]
        ngrams, counts = ngrams[some], counts[some]
    return ngrams[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Each language's profile from rows (doc_id, text, lang)."""
    ship_package(labelled.sparkSession)
    known = labelled.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # a row per language: joined in place, so no language's texts meet in one task
    rows = known.join(F.broadcast(sizes), "lang").where(chance * F.col("n") < sample).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for lang, text in zip(batch[0].to_pylist(), batch[1]):
                found.setdefault(lang, []).append(ngram_counts(text.as_py()))
            for lang, parts in found.items():
                ngrams, where = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([x for _, x in parts]), len(ngrams)).astype(np.int64)
                yield pa.record_batch([pa.array([lang] * len(ngrams), pa.string()), pa.array(ngrams.view(np.int64)),
                                       pa.array(counts)], names=["lang", "ngram", "n"])

    totals = rows.mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE_LENGTH).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for r in top:
        profiles.setdefault(r["lang"], []).append(r["ngram"])
    return {lang: np.array(x, np.uint64) for lang, x in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred and score (1: same profile, 0: nothing in common)."""
    ship_package(docs.sparkSession)
    names, ordered = sorted(profiles), []
    for name in names:
        order = np.argsort(profiles[name])
        ordered.append((profiles[name][order], order))

    def distance(profile: np.ndarray, known: np.ndarray, ranks: np.ndarray) -> float:
        at = np.minimum(np.searchsorted(known, profile), len(known) - 1)
        places = np.abs(ranks[at] - np.arange(len(profile)))
        return float(np.where(known[at] == profile, places, PROFILE_LENGTH).sum())

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            out = []
            for text in batch:
                profile = top_ngrams(*ngram_counts(text.as_py() or ""))
                if not len(profile) or not names:
                    out.append((UNKNOWN, 0.0))
                    continue
                far = [distance(profile, *x) for x in ordered]
                best = int(np.argmin(far))
                out.append((names[best], max(0.0, 1 - far[best] / (PROFILE_LENGTH * len(profile)))))
            langs, scores = zip(*out) if out else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "score"])

    judged = F.arrow_udf(judge, "lang_pred string, score double")
    return docs.withColumn("_judged", judged(F.col("text").cast("string"))).select(
        *(docs[c] for c in docs.columns if c not in ("lang_pred", "score")), "_judged.lang_pred", "_judged.score")


def has_letters(text: Column) -> Column:
    """Whether a text holds a letter; a null one does not."""
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([any(map(str.isalpha, x.as_py() or "")) for x in batch], pa.bool_())

    return F.arrow_udf(judge, "boolean")(text.cast("string"))


def is_held_out(doc_id: Column) -> Column:
    """The third of documents that profiles are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~is_held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
