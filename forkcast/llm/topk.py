"""Exact search for the vectors with the highest inner products.

Vectors belong to the cell of their nearest pivot.  From a cell's pivot, its
radius and its number of vectors follow bounds for any query: the cell's best
product can't exceed one value, and all its products reach another.  Queries
of one group get only the cells that can hold one of their best vectors, and
each meeting of a query group and a block of a cell is solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forkcast.session import Scratch, checkpointed

# There are as many pivots as blocks of vectors, within these limits.
PIVOTS = (32, 4_096)
GROUP_QUERIES = 2_000
BLOCK_VECTORS = 5_000


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two whole-number matrices, exactly:
    in floating point only where no sum can be rounded."""
    largest = (max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (a, b))
    limit = a.shape[1] * next(largest) * next(largest)
    kind = np.float64 if limit < 2**53 else np.int64 if limit < 2**63 else object
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``scores`` the columns of its ``k`` highest values, ties
    to the smaller id, the row's own id left out."""
    order = np.argsort(ids, kind="stable")
    for q, row in enumerate(scores[:, order]):
        cut = min(k + 1, len(row))
        least = np.partition(row, len(row) - cut)[len(row) - cut]
        found = np.flatnonzero(row >= least)
        found = found[ids[order[found]] != own[q]]
        yield q, order[found[np.argsort(-row[found], kind="stable")[:k]]]


def highest_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id``, ``score``: the ``k`` vectors with
    the highest inner products for each query, ties to the smaller id.

    Both tables have columns ``id`` and ``vector`` (array of long).  A vector
    isn't compared with a query of the same id or of another length.  Null ids,
    null vectors and vectors with null components must be gone beforehand.
    Repeated rows of one id count once.  Scores are exact; one that doesn't fit
    a long ends the job with an error.
    """
    spark = vectors.sparkSession
    with Scratch(spark, "topk") as scratch:
        data = vectors.groupBy("id", F.size("vector").alias("length")).agg(F.min("vector").alias("vector"))
        asked = scratch.keep(queries.groupBy("id", F.size("vector").alias("length")).agg(F.min("vector").alias("vector")))
        data = scratch.keep(data)
        n_pivots = min(max(data.count() // BLOCK_VECTORS, PIVOTS[0]), PIVOTS[1])
        pivots = [(r["length"], np.array(r["vector"], dtype=float)) for r in
                  data.orderBy(F.xxhash64("id"), "id").limit(n_pivots).toArrow().to_pylist()]
        lengths = np.array([n for n, _ in pivots])

        def distances(batch: pd.DataFrame) -> np.ndarray:
            """From each vector to each pivot of its length; infinite to others."""
            out = np.full((len(batch), len(pivots)), np.inf)
            for n in set(lengths) & set(batch["length"]):
                rows, columns = np.flatnonzero(batch["length"] == n), np.flatnonzero(lengths == n)
                x, p = matrix(batch["vector"].iloc[rows]), np.stack([pivots[c][1] for c in columns])
                squares = (x**2).sum(1)[:, None] + (p**2).sum(1) - 2 * x @ p.T
                out[np.ix_(rows, columns)] = np.sqrt(np.maximum(squares, 0))
            return out

        def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                far = distances(batch) if len(batch) and pivots else np.full((len(batch), 1), np.inf)
                near = far.min(1)
                # Vectors of a length that no pivot has share a cell without bounds.
                yield batch.assign(cell=np.where(np.isfinite(near), far.argmin(1), -1), distance=near)

        cells = scratch.keep(data.mapInPandas(to_cells, "id long, length int, vector array<long>, cell int, distance double"))
        summary = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toArrow().to_pylist()
        blocks = {r["cell"]: r["n"] // BLOCK_VECTORS + 1 for r in summary}

        def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """The cells that can hold one of a query's best vectors."""
            for batch in batches:
                parts = [(batch["id"].to_numpy(), np.full(len(batch), -1))] if -1 in blocks else []
                for length in batch["length"].unique():
                    mine = [r for r in summary if r["cell"] >= 0 and pivots[r["cell"]][0] == length]
                    if not mine:
                        continue
                    some = batch[batch["length"] == length]
                    q, p = matrix(some["vector"]), np.stack([pivots[r["cell"]][1] for r in mine])
                    size, radius, cell = (np.array([r[c] for r in mine]) for c in ("n", "radius", "cell"))
                    norm = np.sqrt((q**2).sum(1))[:, None]
                    # Some room for rounding.
                    middle, reach = q @ p.T, norm * (radius * (1 + 1e-9) + np.sqrt((p**2).sum(1)) * 1e-12) + 1e-6
                    # The k-th best product is at least what the cells with the highest sure products reach
                    # together; one vector more, as the query itself may be among them.
                    order = np.argsort(reach - middle, axis=1)
                    enough = np.cumsum(size[order], axis=1) > k
                    last = np.take_along_axis(order, enough.argmax(1)[:, None], 1)
                    sure = np.where(enough[:, -1:], np.take_along_axis(middle - reach, last, 1), -np.inf)
                    row, column = np.nonzero(middle + reach >= sure)
                    parts.append((some["id"].to_numpy()[row], cell[column]))
                ids, found = (np.concatenate([part[i] for part in parts]) if parts else [] for i in (0, 1))
                yield pd.DataFrame({"id": ids, "cell": found}).astype({"id": "int64", "cell": "int32"})

        # Queries near each other share a group: they need much the same cells.
        near = scratch.keep(asked.mapInPandas(to_cells, "id long, length int, vector array<long>, cell int, distance double"))
        # Cell after cell, every so many queries make a group; at most one row for each pivot.
        crowd = near.groupBy("cell").agg(F.count("*").alias("n"))
        before = F.sum("n").over(Window.orderBy("cell")) - F.col("n")
        place = F.col("before") + F.pmod(F.xxhash64("id"), F.col("n"))
        grouped = scratch.keep(near.join(F.broadcast(crowd.withColumn("before", before)), "cell")
                               .select("id", "length", "vector", F.floor(place / GROUP_QUERIES).alias("query_group")))
        wanted = scratch.keep(grouped.mapInPandas(needed, "id long, cell int").join(grouped.select("id", "query_group"), "id"))
        sizes = F.create_map(*(F.lit(x) for pair in (blocks or {0: 1}).items() for x in pair))
        parts = cells.withColumn("block", F.pmod(F.xxhash64("id"), F.element_at(sizes, F.col("cell"))).cast("int"))
        left = (wanted.withColumn("block", F.explode(F.sequence(F.lit(0), F.element_at(sizes, F.col("cell")) - 1)))
                .join(grouped.drop("query_group"), "id").select("query_group", "cell", "block", "id", "length", "vector"))
        right = (parts.join(scratch.keep(wanted.select("query_group", "cell").distinct()), "cell")
                 .select("query_group", "cell", "block", "id", "length", "vector"))

        def solve(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for n in set(asked["length"]) & set(given["length"]):
                a, g = asked[asked["length"] == n], given[given["length"] == n]
                own, ids, them = a["id"].to_numpy(), g["id"].to_numpy(), np.stack(g["vector"].to_list())
                for start in range(0, len(a), 256):
                    scores = products(np.stack(a["vector"].iloc[start:start + 256].to_list()), them)
                    for q, columns in best(scores, ids, own[start:], k):
                        rows += [(own[start + q], ids[c], int(scores[q, c])) for c in columns]
            return pd.DataFrame(rows, columns=["query_id", "id", "score"]).astype("int64")

        keys = ["query_group", "cell", "block"]
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(solve, "query_id long, id long, score long")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        return checkpointed(found.select("query_id", place.alias("rank"), "id", "score").where(F.col("rank") <= k))


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``id`` and ``vector``: components times ``scale``, rounded down.  Vectors
    that are null or hold a null or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where("vec_id is not null").where(finite)
            .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    found = highest_products(vectors.where(F.col("id") % 50 == 0), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
