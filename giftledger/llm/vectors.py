"""Exact nearest vectors by inner product, with M-trees searched best-first.

An inner product is no distance, but becomes one order-wise when every vector
gets one more component that makes all lengths equal: the vector with the
largest product is then the nearest. The index is a set of M-trees over disjoint
parts of the vectors. A tree keeps its vectors in pages; each page has a routing
vector, a covering radius, and each entry its distance to the routing vector. A
query opens pages in the order of the least distance their vectors can have, and stops
when that exceeds its k-th best. Stored distances and the triangle
inequality rule out pages and entries without computing their distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftledger.sources.tables import read_table, stage

PAGE = 1_024  # entries of a page
TREE_VECTORS = 16_384  # vectors of a tree
QUERY_BLOCK = 1_024  # queries sent to a tree together
GROUP_BLOCKS = 64  # blocks of queries that a task holds; more repeat the tree in further tasks

# Sums of products stay exact in double precision below this length squared.
_EXACT = 2.0**52
# Bounds on squared distances are widened by this share for rounding.
_SLACK = 1e-9


@dataclass
class Page:
    """A routing vector and what it covers; the vectors themselves are in the lowest pages."""

    router: np.ndarray
    radius: float
    to_router: np.ndarray  # ascending
    ids: np.ndarray
    vectors: np.ndarray


class MTree:
    """An M-tree of two levels of routing vectors over one part of the vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length2: float):
        # small whole numbers stay exact in single precision, which halves the memory read
        self.kind = np.float32 if length2 < 2**23 else np.float64
        # the added component makes every squared length ``length2``
        points = np.hstack([vectors, np.sqrt(np.maximum(length2 - (vectors**2).sum(1), 0))[:, None]])
        self.length2 = length2
        self.root = self._divide(ids, vectors, points, PAGE * 4)

    def _divide(self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, size: int) -> list[tuple[Page, list]]:
        """Halve a part between two far vectors until it fits a page of ``size``, then go on below it."""
        parts, out = [np.arange(len(ids))], []
        while parts:
            own = parts.pop()
            p = points[own]
            if len(own) <= size:
                router = p[((p - p.mean(0)) ** 2).sum(1).argmin()]
                d = np.sqrt(((p - router) ** 2).sum(1))
                order = d.argsort(kind="stable")
                own = own[order]
                below = self._divide(ids[own], vectors[own], points[own], PAGE) if size > PAGE else []
                held = own[:0] if below else own
                out.append((Page(router, float(d.max()), d[order], ids[held], vectors[held].astype(self.kind)), below))
                continue
            a = p[((p - p[0]) ** 2).sum(1).argmax()]
            b = p[((p - a) ** 2).sum(1).argmax()]
            side = np.argsort(p @ (b - a), kind="stable")
            parts += [own[side[:len(own) // 2]], own[side[len(own) // 2:]]]
        return out

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the best ``k`` vectors other than the query's own, ties to smaller ids."""
        target = np.append(query, 0.0)
        size2 = float(query @ query)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        limit = np.inf  # distance of the k-th best so far
        own_kind = query.astype(self.kind)
        queue: list = []

        def add(level: list, number: int) -> int:
            for page, below in level:
                d = float(np.sqrt(((page.router - target) ** 2).sum()))
                heapq.heappush(queue, (max(0.0, d - page.radius), number, d, page, below))
                number += 1
            return number

        number = add(self.root, 0)
        while queue:
            least, _, d, page, below = heapq.heappop(queue)
            if least * (1 - _SLACK) > limit:
                break
            if below:
                number = add(below, number)
                continue
            # an entry nearer than the limit lies in this range of distances to the router
            reach = limit * (1 + _SLACK) + 1e-6
            lo, hi = np.searchsorted(page.to_router, (d - reach, d + reach)) if limit < np.inf else (0, len(page.ids))
            products, ids = page.vectors[lo:hi] @ own_kind, page.ids[lo:hi]
            keep = ids != query_id
            if len(best) == k:
                keep &= products >= best[-1]
            if not keep.any():
                continue
            best_ids, best = np.append(best_ids, ids[keep]), np.append(best, products[keep])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k:
                limit = float(np.sqrt(max(0.0, size2 + self.length2 - 2 * best[-1])))
        return best_ids, best


def top_products(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers (as
    doubles). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    equal scores are ranked by the smaller ``vec_id``, and a query gets fewer
    rows only when there are fewer vectors. Rows without id or vector, and with
    a NULL or non-finite component, take no part. Repeated ids are one vector
    (the first in the order of components). Vectors of different lengths are an
    error, and so are sums of squares from 2**52 on, which doubles do not hold exactly.
    """
    usable = F.expr("vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND "
                    "forall(vector, x -> coalesce(abs(x) < double('infinity') AND NOT isnan(x), false))")
    length2 = F.expr("aggregate(vector, double(0), (s, x) -> s + x * x)")
    rows, _ = stage(vectors.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
                    .withColumn("length2", length2), "vectors")
    n, longest, least, most = rows.agg(F.count(F.lit(1)), F.max("length2"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if n and (least != most or longest >= _EXACT):
        raise ValueError("vectors must have one length, and sums of squares below 2**52")
    trees, longest = max(1, -(-n // TREE_VECTORS)), longest or 0.0
    part = F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int")
    queries = rows.where(is_query).select("vec_id", "vector")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    groups = -(-blocks // GROUP_BLOCKS)
    # each block of queries goes to every tree, as one row; a task gets one tree and one group of blocks
    packed = (queries.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
              .select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"),
                      (F.col("block") % groups).cast("int").alias("group"), "queries"))

    def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(index) and len(asked):
            tree = MTree(index["vec_id"].to_numpy(), matrix(index["vector"]), longest)
            for block in asked["queries"].combine_chunks():
                own = block.values
                for query_id, query in zip(own.field("vec_id").to_pylist(), matrix(own.field("vector"))):
                    ids, products = tree.nearest(query_id, query, k)
                    out.append((np.full(len(ids), query_id), ids, products.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])

    index = rows.select(part.alias("tree"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "vec_id", "vector")
    found = (index.groupBy("tree", "group").cogroup(packed.groupBy("tree", "group"))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth, on components scaled to whole numbers."""
    rows = read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"])
    scaled = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), None)
                         .otherwise(F.floor(x.cast("double") * 64).cast("double")))
    return top_products(rows.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 20 == 0, 20)
