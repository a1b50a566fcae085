"""Nearest vectors by cosine with an inverted multi-index.

Unit vectors are cut into halves and each half gets its own centroids, so a
few centroids make many cells.  A query visits pairs of centroids by summed
distance, nearest first, until the cells hold a set share of all vectors;
what they hold is then ranked by exact cosine.  Neighbouring cells share a shelf
of bounded size, and a full cell spreads over several.  A query's vector travels
once to each shelf it visits and is compared there with whole cells by matrix
products, which leave few vectors for the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse.session import scratch_path

# Centroids are fitted on at most this many vectors, chosen by hash; every vector is indexed.
TRAINING_VECTORS = 20_000
VECTORS_PER_CELL, MOST_CENTROIDS = 200, 256
# Share of all vectors that a query's cells hold.  Vectors without clusters need a
# large one: at 0.8, nine in ten true neighbours are found even among random vectors.
VISITED_SHARE = 0.8
SHELF_VECTORS, SHELF_QUERIES = 8192, 1024
# Pairs whose exact cosines are taken at once.
PAIRS = 1 << 16
# Matrix products differ from exact cosines by less than this.
ROUNDING = 1e-9
ROUNDS = 10

FOUND = "query_id long, vec_id long, score double"


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: no null, non-finite or only zero components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(embedding, lambda x: x != 0)


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors brought to length one."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return unit / np.sqrt((unit * unit).sum(axis=1, keepdims=True))


def halves(vectors: np.ndarray) -> list[np.ndarray]:
    """Both halves of the vectors, brought to length one."""
    middle, unit = (vectors.shape[1] + 1) // 2, directions(vectors)
    return [unit[:, :middle], unit[:, middle:]]


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids * centroids).sum(axis=1)


def fit_centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Centroids of a sample; empty ones stay where they were."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, count).astype(int)].copy()
    for _ in range(ROUNDS):
        nearest = distances(vectors, centroids).argmin(axis=1)
        for cell in np.unique(nearest):
            centroids[cell] = vectors[nearest == cell].mean(axis=0)
    return centroids


def visited(near: list[np.ndarray], held: np.ndarray, enough: float) -> np.ndarray:
    """Cells by summed distance until they hold ``enough`` vectors; ``near`` has the distances to each half's centroids."""
    cells = np.flatnonzero(held)
    cells = cells[np.argsort((near[0][:, None] + near[1]).ravel()[cells], kind="stable")]
    return cells[:np.searchsorted(np.cumsum(held[cells]), enough) + 1]


def cosines(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact cosine of each row pair in double precision, the same for equal vectors wherever they stand."""
    return (vectors * others).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((others * others).sum(axis=1)))


def best(found: pd.DataFrame, count: int) -> pd.DataFrame:
    """The first ``count`` rows of each query by score, ties by id."""
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(count)


def compare_cell(asked: np.ndarray, query_ids: np.ndarray, held: np.ndarray, ids: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` nearest of the ``held`` vectors for each one ``asked``, never one with its own id."""
    near = directions(asked) @ directions(held).T
    near[query_ids[:, None] == ids] = -np.inf
    least = np.partition(near, -count, axis=1)[:, -count] - ROUNDING if len(ids) > count else np.full(len(asked), -np.inf)
    query, at = np.nonzero((near >= least[:, None]) & (near > -np.inf))
    score = [cosines(held[at[i:i + PAIRS]], asked[query[i:i + PAIRS]]) for i in range(0, len(at), PAIRS)]
    return best(pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[at], "score": np.concatenate([np.zeros(0), *score])}), count)


def compare_shelf(queries: pd.DataFrame, entries: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest entries of a shelf for each query, among the cells that the query visits."""
    found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
    if queries.empty or entries.empty:
        return found[0]
    entries = entries.sort_values("cell")
    held, ids, cells = np.stack(entries["embedding"]), entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
    asked, query_ids = np.stack(queries["embedding"]), queries["vec_id"].to_numpy()
    visits, visitors = np.concatenate(queries["cells"].tolist()), np.repeat(np.arange(len(queries)), queries["cells"].map(len))
    order = np.argsort(visits, kind="stable")
    visits, visitors = visits[order], visitors[order]
    for cell in np.intersect1d(cells, visits):
        here, by = (slice(*np.searchsorted(column, [cell, cell + 1])) for column in (cells, visits))
        found.append(compare_cell(asked[visitors[by]], query_ids[visitors[by]], held[here], ids[here], count))
    return best(pd.concat(found), count)


def nearest(vectors: DataFrame, queries: Column, count: int) -> DataFrame:
    """The ``count`` nearest rows of ``vectors(vec_id, embedding)`` for those that ``queries`` selects.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller
    id.  A query never finds its own id, and finds all others if they are
    fewer than ``count``.  Rows without an id or without a direction take no
    part; a repeated query is asked once.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")) \
        .where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    total = clean.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.stack([row["embedding"] for row in clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).collect()])
    size = int(min(max((total / VECTORS_PER_CELL) ** 0.5, 1), MOST_CENTROIDS, len(sample)))
    centroids = [fit_centroids(half, size) for half in halves(sample)]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = [distances(half, own).argmin(axis=1) for half, own in zip(halves(np.stack(batch["embedding"])), centroids)]
                yield batch.assign(cell=near[0] * size + near[1])

    clean.mapInPandas(assign, "vec_id long, embedding array<double>, cell long").write.parquet(path)
    stored = spark.read.parquet(path)
    held = np.zeros(size * size, dtype=np.int64)
    for row in stored.groupBy("cell").count().collect():
        held[row["cell"]] = row["count"]
    asked = stored.where(queries).dropDuplicates(["vec_id"])
    parts = asked.count() // SHELF_QUERIES + 1
    enough = max(VISITED_SHARE * total, count + 1)
    # A cell stands on ``spread`` shelves from ``shelf`` on.
    shelf, spread = (np.cumsum(held) - held) // SHELF_VECTORS, held // SHELF_VECTORS + 1

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 64):
                part = batch.iloc[first:first + 64]
                near = [distances(half, own) for half, own in zip(halves(np.stack(part["embedding"])), centroids)]
                at, shelves, lists = [], [], []
                for i in range(len(part)):
                    cells = np.sort(visited([near[0][i], near[1][i]], held, enough))
                    copies = spread[cells]
                    stands = np.repeat(shelf[cells] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                    own, starts = np.unique(stands, return_index=True)
                    at += [i] * len(own)
                    shelves += own.tolist()
                    lists += np.split(np.repeat(cells, copies), starts[1:])
                yield part.iloc[at][["vec_id", "embedding"]].assign(cells=lists, shelf=shelves)

    def compare(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        return compare_shelf(queries, entries, count)

    used = np.flatnonzero(held)
    places = spark.createDataFrame(pd.DataFrame({"cell": used, "first": shelf[used], "spread": spread[used]}))
    entries = stored.join(F.broadcast(places), "cell") \
        .withColumn("shelf", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("spread"))) \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))) \
        .select("vec_id", "embedding", "cell", "shelf", "part")
    probes = asked.select("vec_id", "embedding").mapInPandas(visit, "vec_id long, embedding array<double>, cells array<long>, shelf long") \
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("long"))
    keys = ["shelf", "part"]
    found = probes.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInPandas(compare, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
