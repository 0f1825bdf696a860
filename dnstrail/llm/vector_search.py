"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised by a codebook of its own, so few centroids make many cells. A
query walks the centroid pairs by summed distance, nearest first, until the cells walked hold the wanted share of all
vectors. Their entries are then ranked by the exact inner product of the original vectors.

Queries go out in blocks of bounded size. Each block meets the whole index in one pass; a task keeps no more than the
nearest ``k`` vectors per query, whatever the size or density of a cell. Codebooks are fitted on a bounded sample.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstrail.llm.common import staged


def fit_codebook(half: np.ndarray, size: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """k-means centroids of one half of the sampled vectors."""
    centres = half[np.random.default_rng(seed).choice(len(half), min(size, len(half)), replace=False)].copy()
    for _ in range(rounds):
        nearest = nearest_centroid(half, centres)
        for c in np.unique(nearest):
            centres[c] = half[nearest == c].mean(axis=0)
    return centres


def nearest_centroid(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * half @ centres.T, axis=1)


def walk_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Cells (i, j), numbered i * len(second) + j, by ascending first[i] + second[j] until they hold ``wanted`` entries."""
    order = np.argsort(np.add.outer(first, second).ravel(), kind="stable")
    order = order[sizes[order] > 0]
    return order[:np.searchsorted(np.cumsum(sizes[order]), wanted) + 1]


def _few_of_each(vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` copies of each distinct vector, in order."""
    rows = np.ascontiguousarray(vectors + 0.0)  # no negative zeros
    _, kind = np.unique(rows.view(np.dtype((np.void, rows.itemsize * rows.shape[1]))).ravel(), return_inverse=True)
    order = np.argsort(kind, kind="stable")
    nth = np.arange(len(kind)) - np.searchsorted(kind[order], kind[order])
    return np.sort(order[nth < k])


class _Nearest:
    """The ``k`` nearest entries found so far for each query of a block; ties go to the smaller id.

    Products are first bounded from above in single precision. Only entries whose bound reaches the query's ``k``-th best
    score so far get an exact score.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, walks: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.walks = np.ascontiguousarray(np.unpackbits(walks, axis=1).T).view(bool)  # a row for each cell
        largest = np.abs(vectors).max(axis=1)
        unit = vectors / largest[:, None]
        lengths = np.sqrt((unit**2).sum(axis=1))
        self.lengths = largest * lengths
        self.short = np.column_stack([unit / lengths[:, None], np.ones(len(ids))]).astype(np.float32)
        self.limit = np.full(len(ids), -np.inf)
        self.found, self.pending = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))], 0

    def add(self, cell: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Rank entries of one cell, ordered by id, for the queries whose walk came by."""
        who = np.flatnonzero(self.walks[cell])
        if not len(who):
            return
        few = _few_of_each(vectors, self.k + 1)  # one more, as a query's own vector does not count
        ids, vectors, short = ids[few], vectors[few], self.short[who]
        unit = np.abs(vectors).max()
        scaled = vectors / unit
        error = np.sqrt((scaled**2).sum(axis=1)) * (4 * np.finfo(np.float32).eps * short.shape[1]) + 1e-35  # at most
        scaled = np.column_stack([scaled, error]).astype(np.float32)
        at_once = max(4 * self.k, 4_000_000 // len(who))
        for start in range(0, len(ids), at_once):
            part = slice(start, start + at_once)
            above = short @ scaled[part].T
            with np.errstate(over="ignore"):
                floor = (self.limit[who] / self.lengths[who] / unit).astype(np.float32)
            new = np.flatnonzero(floor == -np.inf)
            if len(new) and above.shape[1] > self.k + 1:
                below = above[new] - 2 * scaled[part, -1]
                floor[new] = np.partition(below, -self.k - 1, axis=1)[:, -self.k - 1]
            q, entry = np.divmod(np.flatnonzero(above >= floor[:, None]), above.shape[1])
            query, entry = who[q], entry + start
            score = np.concatenate([(self.vectors[query[a:a + 50_000]] * vectors[entry[a:a + 50_000]]).sum(axis=1)
                                    for a in range(0, len(query) + 1, 50_000)])
            keep = (score >= self.limit[query]) & (self.ids[query] != ids[entry])
            self.found.append((query[keep], ids[entry[keep]], score[keep]))
            self.pending += int(keep.sum())
            if self.pending > max(10_000, self.k * len(self.ids)):
                self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, entry, score = (np.concatenate(x) for x in zip(*self.found))
        order = np.lexsort((entry, -score, query))
        query, entry, score = query[order], entry[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query, "left")
        keep, last = place < self.k, place == self.k - 1
        self.found, self.pending = [(query[keep], entry[keep], score[keep])], 0
        self.limit[query[last]] = score[last]
        return self.found[0]


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Finite, non-zero vectors of the usual length, one per id."""
    x = F.col(vector_column).cast("array<double>")
    good = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), x.alias("vector")).filter(
        F.col("vec_id").isNotNull() & (F.size("vector") > 1)
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0))
    return staged(good.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")


def nearest_vectors(vectors: DataFrame, query_every: int = 20, k: int = 20, centroids: int = 16, share: float = 0.75,
                    least: int = 2000, sample: int = 10_000, block: int = 10_000,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every query: query_id, rank (from 1), vec_id and score, the exact inner product.

    Queries are the vectors whose id is divisible by ``query_every``; candidates are all others than the query itself. A
    walk ends when its cells hold ``share`` of all vectors, but not before ``least``. Vectors that are null, zero, of an
    unusual length or not finite take no part. Of rows with the same id, the smallest vector counts. An empty table
    gives an empty result.
    """
    spark, out = vectors.sparkSession, "query_id bigint, vec_id bigint, score double"
    usable = _usable(vectors, id_column, vector_column)
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable, total, middle = usable.filter(F.size("vector") == lengths["n"]), lengths["count"], lengths["n"] // 2
    drawn = np.array([r[0] for r in usable.orderBy(F.xxhash64("vec_id")).limit(sample).select("vector").collect()])
    books = [fit_codebook(drawn[:, :middle], centroids), fit_codebook(drawn[:, middle:], centroids)]

    @F.pandas_udf("int")
    def cell_of(column: pd.Series) -> pd.Series:
        x = np.stack(column.to_numpy())
        return pd.Series(nearest_centroid(x[:, :middle], books[0]) * len(books[1]) + nearest_centroid(x[:, middle:], books[1])).astype("int32")

    index = staged(usable.withColumn("cell", cell_of("vector")).sortWithinPartitions("cell", "vec_id"), "multi-index")
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for cell, n in index.groupBy("cell").count().collect():
        sizes[cell] = n
    wanted = max(least, round(share * total))

    @F.pandas_udf("binary")
    def walk_of(column: pd.Series) -> pd.Series:
        x = np.stack(column.to_numpy())
        near = -(x[:, :middle] @ books[0].T), -(x[:, middle:] @ books[1].T)  # least is nearest
        walked = np.zeros((len(x), len(sizes)), bool)
        for row, first, second in zip(walked, *near):
            row[walk_cells(first, second, sizes, wanted)] = True
        return pd.Series([row.tobytes() for row in np.packbits(walked, axis=1)])

    queries = index.filter(F.col("vec_id") % query_every == 0)
    blocks = max(1, -(-queries.count() // block))
    results = []
    for number in range(blocks):
        mine = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        mine = mine.select("vec_id", "vector", walk_of("vector").alias("walk")).toArrow()
        if len(mine):
            results.append(index.mapInArrow(_search(spark, mine, k), out))
    if not results:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(spark, queries: pa.Table, k: int):
    """A pass of one block of queries over the index."""
    vectors = queries.column("vector").combine_chunks().flatten().to_numpy().reshape(len(queries), -1)
    walks = np.array([np.frombuffer(w, np.uint8) for w in queries.column("walk").to_pylist()])
    sent = spark.sparkContext.broadcast((queries.column("vec_id").to_numpy(), vectors, walks))

    def run(batches):
        nearest = _Nearest(*sent.value, k)
        for batch in batches:
            entries, cells = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("vec_id", "cell"))
            x = batch.column(batch.schema.get_field_index("vector")).flatten().to_numpy().reshape(len(entries), -1)
            edges = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
            for a, b in zip(edges, edges[1:]):
                if b > a:
                    nearest.add(int(cells[a]), entries[a:b], x[a:b])
        query, entry, score = nearest.settle()
        for a in range(0, len(query), 50_000):
            part = slice(a, a + 50_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest.ids[query[part]]), pa.array(entry[part]), pa.array(score[part])], ["query_id", "vec_id", "score"])

    return run
