"""Exact k-means over integer vectors, with Shallot search for the nearest centroid.

Every vector carries bounds from round to round: how far its centroid is at most,
how far any other is at least, and which centroid was second nearest. Most vectors
keep their centroid by the bounds alone. The others start from the closer of the
two remembered centroids and scan its neighbours in order of distance; a neighbour
further away than the two best distances together cannot matter, and that ball
shrinks as soon as a closer second is found. Bounds are floating-point numbers with
a margin; whatever survives them is compared in integers, so results are exact.

Each round writes vectors and bounds as Parquet in the shared work folder, so a lost
executor repeats one round at most. Only centroids and their sums, ``k`` rows of one
vector each, pass through the driver.

Defined results: vectors that are null, have another length, or hold a null or
non-finite component are left out, as are those with a component of 131,072 or more
in size, whose distances would not fit 64 bits. Equally near centroids: the smaller
number wins. Repeated rows are vectors of their own. With fewer vectors than
centroids every vector starts one; without vectors the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import work_dir

#: Relative margin that covers the rounding of square roots and sums.
MARGIN = 1e-12
LIMIT = 1 << 27
ROWS = "cluster int, second int, upper double, lower double, distance long"


@dataclass
class Clusters:
    """``members`` holds (id, cluster, distance), the distance squared; ``centroids`` one integer vector each."""

    members: DataFrame
    centroids: np.ndarray


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """(id, vector): each component times ``scale``, floored; unusable vectors are left out."""
    whole = F.transform(F.col("vector"), lambda x: F.floor(x.cast("double") * scale).cast("int"))
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LIMIT, F.lit(False)))
    plain = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    return plain.where((F.size("vector") == dims) & usable).select("id", whole.alias("vector"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Row by row."""
    gaps = vectors - centroids
    return np.einsum("ij,ij->i", gaps, gaps)


class ShallotSearch:
    """Moves bounds from the centroids of one round to those of the next, and finds the nearest."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.centroids = centroids
        k = len(centroids)
        between = np.sqrt(np.stack([squared_distances(centroids, c) for c in centroids]).astype(float))
        moved = np.sqrt(squared_distances(centroids, centroids if before is None else before).astype(float)) * (1 + MARGIN)
        self.moved = moved
        self.others_moved = np.array([np.delete(moved, a).max(initial=0.0) for a in range(k)])
        np.fill_diagonal(between, np.inf)
        self.half_gap = between.min(axis=1) / 2 * (1 - MARGIN)
        self.neighbours = np.argsort(between, axis=1, kind="stable")[:, : k - 1]
        self.ranges = np.take_along_axis(between, self.neighbours, axis=1) * (1 - MARGIN)

    def assign(self, vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring ``cluster``, ``second`` and both bounds up to date in place."""
        upper += self.moved[cluster]
        lower -= self.others_moved[cluster]
        if len(self.centroids) == 1:
            return
        open_ = np.flatnonzero(upper * (1 + MARGIN) >= np.maximum(lower, self.half_gap[cluster]))
        own = squared_distances(vectors[open_], self.centroids[cluster[open_]])
        upper[open_] = np.sqrt(own) * (1 + MARGIN)
        still = upper[open_] * (1 + MARGIN) >= np.maximum(lower[open_], self.half_gap[cluster[open_]])
        open_, own = open_[still], own[still]
        self._scan(vectors, open_, own, cluster, second, upper, lower)

    def _scan(self, vectors, open_, own, cluster, second, upper, lower) -> None:
        near, next_ = cluster[open_], second[open_]
        other = squared_distances(vectors[open_], self.centroids[next_])
        swap = (other < own) | ((other == own) & (next_ < near))
        near, next_ = np.where(swap, next_, near), np.where(swap, near, next_)
        best, runner_up = np.where(swap, other, own), np.where(swap, own, other)
        start, tried, radius = near.copy(), next_.copy(), np.sqrt(best) * (1 + MARGIN)
        live = np.arange(len(open_))
        for step in range(len(self.centroids) - 1):
            live = live[self.ranges[start[live], step] <= radius[live] + np.sqrt(runner_up[live]) * (1 + MARGIN)]
            if not len(live):
                break
            at = live[self.neighbours[start[live], step] != tried[live]]
            j = self.neighbours[start[at], step]
            found = squared_distances(vectors[open_[at]], self.centroids[j])
            first = (found < best[at]) | ((found == best[at]) & (j < near[at]))
            between = ~first & ((found < runner_up[at]) | ((found == runner_up[at]) & (j < next_[at])))
            runner_up[at] = np.where(first, best[at], np.where(between, found, runner_up[at]))
            next_[at] = np.where(first, near[at], np.where(between, j, next_[at]))
            best[at], near[at] = np.where(first, found, best[at]), np.where(first, j, near[at])
        cluster[open_], second[open_] = near, next_
        upper[open_], lower[open_] = np.sqrt(best) * (1 + MARGIN), np.sqrt(runner_up) * (1 - MARGIN)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def _assigner(search: ShallotSearch, measure: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            state = [np.array(batch.column(c)) for c in ("cluster", "second", "upper", "lower")]
            search.assign(vectors, *state)
            distance = squared_distances(vectors, search.centroids[state[0]]) if measure else np.zeros(len(vectors), np.int64)
            columns = [batch.column("id"), batch.column("vector"), *map(pa.array, state), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "cluster", "second", "upper", "lower", "distance"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cluster, members, total) of one batch each."""
    for batch in batches:
        vectors, cluster = _matrix(batch.column("vector")), batch.column("cluster").to_numpy()
        order = np.argsort(cluster, kind="stable")
        present, starts = np.unique(cluster[order], return_index=True)
        sums = np.add.reduceat(vectors[order], starts, axis=0) if len(order) else vectors
        members = np.diff(np.r_[starts, len(order)])
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(members), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "members", "total"])


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by its members' floored mean; one without members stays."""
    parts = state.select("vector", "cluster").mapInArrow(_add_up, "cluster int, members long, total array<long>")
    sums = parts.select("cluster", "members", F.posexplode("total")).groupBy("cluster", "pos").agg(
        F.sum("members").alias("members"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")
    )
    means = centroids.copy()
    for row in sums.collect():  # one row for each component of each centroid
        means[row.cluster, row.pos] = int(row.total) // row.members
    return means


def _remove(spark: SparkSession, path: str) -> None:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def cluster_vectors(
    vectors: DataFrame,
    start_order: Callable[[Column], Column],
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dims: int = 64,
    k: int = 8,
    rounds: int = 10,
    scale: int = 1024,
) -> Clusters:
    """Clusters after ``rounds`` rounds of assigning vectors and moving centroids, and one last assignment.

    The ``k`` vectors whose ids come first by ``start_order`` are the first centroids.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "centroid-clusters")
    plain = integer_vectors(vectors, id_col, vector_col, dims, scale)
    first = plain.orderBy(start_order(F.col("id")), "id", "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), dims)
    kind = plain.schema["id"].dataType.simpleString()
    if not first:
        return Clusters(spark.createDataFrame([], f"id {kind}, cluster int, distance long"), centroids)
    state = plain.select(
        "*", F.lit(0).alias("cluster"), F.lit(min(1, len(first) - 1)).alias("second"),
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"),
    )
    before, path = None, None
    for turn in range(rounds + 1):
        assigned = state.mapInArrow(_assigner(ShallotSearch(centroids, before), turn == rounds), f"id {kind}, vector array<int>, {ROWS}")
        done, path = path, f"{folder}/round-{turn}"
        assigned.write.parquet(path)
        state = spark.read.schema(assigned.schema).parquet(path)
        if done:
            _remove(spark, done)
        if turn < rounds:
            before, centroids = centroids, _means(state, centroids)
    return Clusters(state.select("id", "cluster", "distance"), centroids)
