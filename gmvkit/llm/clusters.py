"""Clustering vectors around centroids in whole numbers, with Orchard's search for the nearest one.

Each centroid has a list of the others, nearest first.  A vector walks the list
of its current centroid and jumps to the list of a closer one whenever it finds
one.  It stops where the list's centroids are more than twice as far from the
current centroid as the vector is: by the triangle inequality none of them can
be closer.  Equally near centroids go to the smaller number.

All arithmetic is exact, so the result does not depend on how rows are spread
over tasks.  Rounds move only one sum per task, cluster and component.

Vectors that are null, hold null or non-finite components or do not have
``dims`` components are left out.  Repeated rows count as often as they occur,
with fewer vectors than clusters each vector starts one, and an empty table
gives an empty result.  Columns beyond the id and the vector are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gmvkit.llm.tables import read_table, staged
from gmvkit.llm.vectors import matrix, scaled_vectors
from gmvkit.session import ship_package

CLUSTERS, ROUNDS, DIMS, SCALE = 16, 3, 64, 64


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point, and the squared distance to it."""
    gaps = np.stack([((centroids - c) ** 2).sum(1) for c in centroids])
    lists = np.argsort(gaps, axis=1, kind="stable")
    # a centroid is beyond twice a distance if a quarter of its squared gap, rounded up, is beyond the squared distance
    quarters = -(-np.take_along_axis(gaps, lists, axis=1) // 4)
    at, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    best = ((points - centroids[0]) ** 2).sum(1)
    seen = np.zeros((len(points), len(centroids)), bool)
    seen[:, 0] = True
    live = np.arange(len(points))
    while len(live):
        live = live[place[live] < len(centroids)]
        live = live[quarters[at[live], place[live]] <= best[live]]
        other = lists[at[live], place[live]]
        place[live] += 1
        new = ~seen[live, other]
        row, other = live[new], other[new]
        seen[row, other] = True
        distance = ((points[row] - centroids[other]) ** 2).sum(1)
        closer = (distance < best[row]) | (distance == best[row]) & (other < at[row])
        row = row[closer]
        at[row], best[row], place[row] = other[closer], distance[closer], 0
    return at, best


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """Of each cluster with vectors: the sum of every component, then their number."""
    shared, dims = vectors.sparkSession.sparkContext.broadcast(centroids), centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(shared.value), dims + 1), np.int64)
        for batch in batches:
            points = matrix(batch["x"], dims)
            cluster, _ = nearest(points, shared.value)
            np.add.at(totals, cluster, np.c_[points, np.ones(len(points), np.int64)])
        cluster, component = np.nonzero(totals[:, -1:] * np.ones(dims + 1, np.int64))
        yield pa.record_batch([pa.array(cluster), pa.array(component), pa.array(totals[cluster, component])],
                              names=["cluster", "component", "total"])

    rows = vectors.select("x").mapInArrow(add, "cluster long, component long, total long") \
        .groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    result: dict[int, list[int]] = defaultdict(lambda: [0] * (dims + 1))
    for row in rows:
        result[row["cluster"]][row["component"]] = int(row["total"])
    return result


def first_centroids(vectors: DataFrame, clusters: int, dims: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests: the same choice in every run."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(digest, "x").limit(clusters).collect()
    return np.array([r["x"] for r in rows], np.int64).reshape(len(rows), dims)


def cluster_vectors(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dims: int = DIMS,
                    scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of every usable vector, stored, and the final centroids."""
    spark = table.sparkSession
    ship_package(spark)
    vectors = staged(scaled_vectors(table, scale).where(F.size("x") == dims), "vectors")
    centroids = first_centroids(vectors, clusters, dims)
    for _ in range(rounds if len(centroids) else 0):
        for cluster, (*total, count) in _sums(vectors, centroids).items():
            centroids[cluster] = [t // count for t in total]
    shared = spark.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = nearest(matrix(batch["x"], dims), shared.value)
                yield pa.record_batch([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                      names=["vec_id", "cluster", "distance"])

    return staged(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned"), centroids


def clustered_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its cluster, the cluster's and the total inertia, and a digest of the centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, inertia[c], sum(inertia.values()), ",".join(map(str, centroids[c].tolist()))) for c in inertia]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
