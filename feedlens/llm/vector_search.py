"""Exact search for the vectors with the largest inner products.

Equal segments of a vector have a mean and a deviation.  From those of two
vectors follows the least distance they can have, and with it the largest inner
product.  Few long segments rule out most far vectors, more and shorter ones
those that are left, and only what survives is compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import work_path
from feedlens.sources.tables import read_table

_NONE = np.iinfo(np.int64).min
#: Segments of each resolution, coarse to fine.
_SEGMENTS = (4, 16)


def whole_vectors(column: pa.ListArray, width: int, scale: int = 256) -> np.ndarray:
    """Rows of ``floor(scale * x)``, filled up with zeros or cut to ``width``."""
    sizes = column.value_lengths().to_numpy()
    values = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out[:, :width]


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, weighted so that the inner
    product of two such rows is at least that of the vectors.

    A squared distance is at least ``length * (gap of means^2 + gap of
    deviations^2)`` summed over the segments; the vectors' own squared lengths
    are the same sums without gaps, which leaves the products.
    """
    length = -(-vectors.shape[1] // segments)
    padded = np.pad(vectors, ((0, 0), (0, length * segments - vectors.shape[1])))
    parts = padded.reshape(len(vectors), segments, length)
    return np.concatenate([parts.mean(2), parts.std(2)], 1) * length ** 0.5


class Searcher:
    """The best ``k`` of the vectors seen so far for each of some queries.

    ``floors`` are scores that ``k`` vectors are known to reach."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, floors: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.floors = np.full(len(ids), _NONE) if floors is None else floors.copy()
        self.statistics = [segment_statistics(vectors, s) for s in _SEGMENTS]
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.best = np.zeros((3, 0), np.int64)  # query, score, vector id

    def see(self, ids: np.ndarray, vectors: np.ndarray, pairs: int = 1 << 21) -> None:
        """Compare with more vectors, about ``pairs`` pairs at a time."""
        step = max(1, pairs // max(1, len(self.ids)))
        for k in range(0, len(ids), step):
            self._see(ids[k:k + step], vectors[k:k + step])

    def _see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rows, columns = np.arange(len(self.ids)), np.arange(len(ids))
        # Rounding stays far below this part of the vectors' lengths.
        slack = 1 + 1e-9 * self.lengths * np.linalg.norm(vectors, axis=1).max()
        alive = np.ones((len(rows), len(columns)), bool)
        for segments, own in zip(_SEGMENTS, self.statistics):
            bound = own[rows] @ segment_statistics(vectors[columns], segments).T
            alive &= bound >= (self.floors - slack)[rows, None]
            near, far = alive.any(1), alive.any(0)
            rows, columns, alive = rows[near], columns[far], alive[near][:, far]
        if not alive.size:
            return
        if alive.mean() > 0.05:
            scores = self.vectors[rows] @ vectors[columns].T
            i, j = np.nonzero(alive & (scores >= self.floors[rows, None]))
            scores = scores[i, j]
        else:
            i, j = np.nonzero(alive)
            scores = np.einsum("ij,ij->i", self.vectors[rows[i]], vectors[columns[j]])
        found = np.stack([rows[i], scores.astype(np.int64), ids[columns[j]]])
        found = found[:, (found[1] >= self.floors[found[0]]) & (found[2] != self.ids[found[0]])]
        self._keep(np.concatenate([self.best, found], 1))

    def _keep(self, found: np.ndarray) -> None:
        """Keep the best ``k`` of each query, of equals those with the smallest ids."""
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], np.arange(len(self.ids) + 1))
        rank = np.arange(found.shape[1]) - first[found[0]]
        self.best = found[:, rank < self.k]
        last = found[:, rank == self.k - 1]
        self.floors[last[0]] = np.maximum(self.floors[last[0]], last[1])


def _scan(vectors: DataFrame, queries, width: int, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the best of each partition."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(batches):
        ids, own, floors = queries.value
        searcher = Searcher(ids, own.astype(np.float64), k, floors)
        for batch in batches:
            searcher.see(batch.column(0).to_numpy(), whole_vectors(batch.column(1), width))
        query, score, vec_id = searcher.best
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vec_id), pa.array(score)], schema=schema)

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, queries_at_once: int = 1 << 16,
                    sample_rows: int = 1 << 18) -> DataFrame:
    """The ``k`` vectors of ``vectors`` with the largest inner products for each
    row of ``queries`` (both vec_id, embedding), in whole numbers of 1/256.

    Returns query_id, rank, vec_id and score; ties go to the smaller vec_id, and
    a query has fewer rows if there are fewer vectors.  Rows without an id or
    vector, or with a component that is null or not finite, take no part.
    Shorter vectors count as filled up with zeros.  A vector is not compared
    with rows of its own id; of queries with equal ids one is taken.  Scores are
    exact below 2^53.

    At most ``queries_at_once`` queries go to every task, with a pass over the
    vectors for each such block.  A first look at a sixteenth of the vectors, in
    tasks of about ``sample_rows``, gives the scores that the others must reach.
    """
    spark, folder = vectors.sparkSession, work_path(vectors.sparkSession, "vector_search")

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return df.select(df["vec_id"].cast("long"), df["embedding"].cast("array<double>")).where(
            F.col("vec_id").isNotNull() & finite)

    vectors = usable(vectors)
    usable(queries).dropDuplicates(["vec_id"]).write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    n_queries, width = queries.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    blocks = max(1, -(-n_queries // queries_at_once))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(16)) == 0)
    sample = sample.repartition(max(1, sample.count() // sample_rows))
    for block in range(blocks):
        rows = queries.where(F.pmod(F.hash("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = rows["vec_id"].to_numpy()
        own = whole_vectors(pa.concat_arrays(rows["embedding"].chunks) if len(ids)
                            else pa.array([], pa.list_(pa.float64())), width)

        def sent(floors):
            return spark.sparkContext.broadcast((ids, own, floors))

        reached = (_scan(sample, sent(None), width, k)
                   .withColumn("rank", F.row_number().over(_best_first())).where(F.col("rank") == k)
                   .select("query_id", "score").toArrow())
        order, floors = np.argsort(ids), np.full(len(ids), _NONE)
        floors[order[np.searchsorted(ids, reached["query_id"].to_numpy(), sorter=order)]] = reached["score"].to_numpy()
        (_scan(vectors, sent(floors), width, k)
         .withColumn("rank", F.row_number().over(_best_first())).where(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/found/{block}"))
    return spark.read.parquet(*(f"{folder}/found/{block}" for block in range(blocks)))


def _best_first():
    return Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")


def similar_embeddings(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The nearest vectors of every embedding whose id is divisible by ``every``."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0), k)


SIMILAR_EMBEDDINGS_SQL = """
WITH whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0)
SELECT q.vec_id AS query_id,
       (row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.v, c.v) DESC, c.vec_id))::INT AS rank,
       c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
FROM whole q JOIN whole c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id QUALIFY rank <= 5
"""
