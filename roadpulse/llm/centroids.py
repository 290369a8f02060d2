"""Exact k-means on integer vectors, with most distances ruled out before they are computed.

Each vector remembers its centroid, the second nearest one, an upper bound of the distance to the first and a lower bound of
the distance to all others.  While the first stays below the second, nothing is computed.  Otherwise the search starts from
the closer of the two remembered centroids and visits that one's neighbours in order of distance: by the triangle inequality
only neighbours within its own distance plus the second-best distance so far can matter, and this ball shrinks as closer
ones turn up.  Bounds are floats with a margin for rounding; whatever they can't rule out is compared in whole numbers.

Spark holds the vectors and their bounds; only the centroids, k times the number of components, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.workspace import materialize

#: Relative margin of the float bounds; 64-bit square roots are exact to about 1e-16.
MARGIN = 1e-9
_STATE = "cluster int, second int, upper double, lower double"


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances between rows of two integer arrays, exact."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


class CentroidSearch:
    """Centroids of one round with, for each, its neighbours in order of distance."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray) -> None:
        self.centroids = centroids
        apart = centroids[:, None, :] - centroids[None, :, :]
        distances = np.sqrt(np.einsum("ijk,ijk->ij", apart, apart).astype(np.float64))
        self.order = np.argsort(distances, axis=1, kind="stable")
        self.sorted = np.take_along_axis(distances, self.order, axis=1)
        self.moved = moved
        #: The farthest that any centroid but this one has moved.
        self.others_moved = np.array([np.delete(moved, c).max(initial=0.0) for c in range(len(moved))])

    def assign(self, vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the assignment and bounds of ``vectors`` up to date, in place; ties go to the smaller number."""
        upper += self.moved[cluster]
        lower -= self.others_moved[cluster]
        open_ = np.flatnonzero(upper * (1 + MARGIN) >= lower * (1 - MARGIN))
        exact = _squared(vectors[open_], self.centroids[cluster[open_]])
        upper[open_] = np.sqrt(exact.astype(np.float64))
        still = upper[open_] * (1 + MARGIN) >= lower[open_] * (1 - MARGIN)
        open_, exact = open_[still], exact[still]
        if not len(open_) or len(self.centroids) == 1:
            return
        found = vectors[open_]
        best, best_at = exact, cluster[open_].copy()
        next_, next_at = _squared(found, self.centroids[second[open_]]), second[open_].copy()
        self._order(best, best_at, next_, next_at)
        start, start_distance = best_at.copy(), np.sqrt(best.astype(np.float64))
        searching = np.arange(len(open_))
        for rank in range(len(self.centroids)):
            reach = start_distance[searching] + np.sqrt(next_[searching].astype(np.float64))
            searching = searching[self.sorted[start[searching], rank] * (1 - MARGIN) <= reach * (1 + MARGIN)]
            if not len(searching):
                break
            other = self.order[start[searching], rank]
            new = (other != best_at[searching]) & (other != next_at[searching])
            rows, other = searching[new], other[new]
            distance = _squared(found[rows], self.centroids[other])
            closer = (distance < next_[rows]) | ((distance == next_[rows]) & (other < next_at[rows]))
            rows = rows[closer]
            next_[rows], next_at[rows] = distance[closer], other[closer]
            pair = best[rows], best_at[rows], next_[rows], next_at[rows]
            self._order(*pair)
            best[rows], best_at[rows], next_[rows], next_at[rows] = pair
        cluster[open_], second[open_] = best_at, next_at
        upper[open_], lower[open_] = np.sqrt(best.astype(np.float64)), np.sqrt(next_.astype(np.float64))

    @staticmethod
    def _order(best: np.ndarray, best_at: np.ndarray, next_: np.ndarray, next_at: np.ndarray) -> None:
        """Swap where the second is closer, or as close with a smaller number."""
        swap = (next_ < best) | ((next_ == best) & (next_at < best_at))
        best[swap], next_[swap] = next_[swap], best[swap]
        best_at[swap], next_at[swap] = next_at[swap], best_at[swap]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _assigned(vectors: DataFrame, centroids: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``vectors`` with their state after one more assignment, and their exact squared distance."""
    first = moved is None
    keep = [c for c in vectors.columns if c == "vector" or c.startswith("_")]
    search = CentroidSearch(centroids, np.zeros(len(centroids)) if first else moved)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column("vector"), search.centroids.shape[1])
            if first:
                cluster, second = np.zeros(len(found), np.int32), np.full(len(found), min(1, len(search.centroids) - 1), np.int32)
                upper, lower = np.full(len(found), np.inf), np.zeros(len(found))
            else:
                cluster, second, upper, lower = (batch.column(c).to_numpy().copy() for c in ("cluster", "second", "upper", "lower"))
            search.assign(found, cluster, second, upper, lower)
            state = {"cluster": cluster, "second": second, "upper": upper, "lower": lower,
                     "distance": _squared(found, search.centroids[cluster])}
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in keep}, **{c: pa.array(v) for c, v in state.items()}})

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields if f.name in keep)
    return vectors.mapInArrow(assign, f"{kept}, {_STATE}, distance bigint")


def _moved_to(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's members' mean, rounded down per component; a centroid without members stays."""
    width = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            np.add.at(sums, cluster, _matrix(batch.column("vector"), width))
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(used.astype(np.int32)), "members": pa.array(counts[used]), "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))}
        )

    parts = assigned.select("cluster", "vector").mapInArrow(add_up, "cluster int, members bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("members").alias("members"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
    moved = centroids.copy()
    for row in totals.collect():  # one row per centroid
        moved[row.cluster] = [total // row.members for total in row[2:]]
    return moved


def cluster_vectors(spark: SparkSession, vectors: DataFrame, start: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """Assign ``vectors`` (vector: array of integers, all of one length) to the nearest of the centroids.

    ``start`` holds the first centroids.  Each of ``rounds`` rounds assigns every vector and moves every centroid to its
    members' mean, rounded down; then vectors are assigned once more.  Distances are squared Euclidean and ties go to the
    smaller number.  Returns the vectors with all their columns, ``cluster`` and ``distance``, and the final centroids.
    Repeated rows count each time, and input columns named like the two results give way to them.  An empty table gives
    no rows and leaves the centroids where they were.
    """
    names = [c for c in vectors.columns if c not in ("cluster", "distance")]
    if not start:
        none = {"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("bigint")}
        return vectors.select(*[f"`{c}`" for c in names]).limit(0).withColumns(none), []
    centroids, moved = np.array(start, np.int64), None
    plain = ["vector" if c == "vector" else f"_{i}" for i, c in enumerate(names)]
    vectors = vectors.select(*[F.col(f"`{c}`").alias(p) for c, p in zip(names, plain)])
    for _ in range(rounds):
        vectors = materialize(spark, _assigned(vectors, centroids, moved), "centroids")
        before, centroids = centroids, _moved_to(vectors, centroids)
        moved = np.sqrt(((centroids - before) ** 2).sum(axis=1).astype(np.float64)) * (1 + MARGIN)
    assigned = _assigned(vectors, centroids, moved).select(*plain, "cluster", "distance")
    return materialize(spark, assigned, "centroids").toDF(*names, "cluster", "distance"), centroids.tolist()
