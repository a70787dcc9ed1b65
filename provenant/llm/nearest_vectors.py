"""Nearest neighbours by cosine, found by counting collisions.

Vectors are projected on single random lines, and each line keeps its projections
as a sorted array. Around a query's own projection a window is opened on every
line; a vector within it collides. The windows widen step by step, as if all
vectors were hashed anew with wider buckets, until enough vectors collide on enough
lines; those are compared exactly.

The arrays are built once per block of vectors. Blocks stay where they are dealt, and
all queries stream past each. Only a query's best few per block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provenant.llm.texts import map_batches, table

#: Neighbours returned.
NEIGHBOURS = 5
#: Lines, and the share of them on which a candidate must collide.
LINES = 64
COLLIDING = 0.7
#: Candidates of a block after which its windows stop widening, as its share.
ENOUGH = 0.1
#: First half-width of a window between unit vectors, and its growth.
WIDTH, GROWTH = 0.1, 1.4
#: Vectors of a block, and queries that are searched at once.
BLOCK = 4096
QUERIES = 1024
SEED = 20_180_407


class SortedLines:
    """One block of unit vectors, with its sorted projections."""

    def __init__(self, units: np.ndarray, lines: np.ndarray):
        projected = units @ lines
        order = np.argsort(projected, axis=0, kind="stable")
        self.n = len(units)
        self.sorted = np.take_along_axis(projected, order, axis=0).T.copy()
        self.order = order.T.ravel()
        self.base = np.arange(lines.shape[1]) * self.n

    def candidates(self, projected: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, the vectors that collide with it on enough lines, at least ``least`` if there are as many."""
        need = int(np.ceil(COLLIDING * len(self.base)))
        least = min(least, self.n)
        steps = [WIDTH]
        while steps[-1] < 2.5 * np.abs(projected).max(initial=1):
            steps.append(steps[-1] * GROWTH)
        steps.append(np.inf)
        # Where each window begins and ends, by step, line and query.
        edges = np.array([[(np.searchsorted(s, p - w, "left"), np.searchsorted(s, p + w, "right")) for s, p in zip(self.sorted, projected.T)] for w in steps])
        for q in range(len(projected)):
            hits, low, high = np.zeros(self.n, np.int64), edges[0, :, 0, q], edges[0, :, 0, q]
            for step in edges[..., q]:
                # Only what the wider window adds is counted.
                begin = np.concatenate([step[:, 0], high]) + np.tile(self.base, 2)
                run = np.concatenate([low - step[:, 0], step[:, 1] - high])
                at = np.repeat(begin + run - np.cumsum(run), run) + np.arange(run.sum())
                hits += np.bincount(self.order[at], minlength=self.n)
                low, high = step[:, 0], step[:, 1]
                if (found := np.flatnonzero(hits >= need)).size >= least:
                    break
            yield found


def scaled(rows: np.ndarray) -> np.ndarray:
    """Rows divided by powers of two, which rounds nothing, so that squares of very large or small values don't overflow."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(1, initial=0))[1][:, None])


class VectorBlock:
    """Vectors of one length with their ids, ready to be searched."""

    def __init__(self, ids: np.ndarray, data: np.ndarray):
        self.ids, self.data = ids, scaled(data)
        self.norms = np.sqrt((self.data * self.data).sum(1))
        self.lines = np.random.default_rng(SEED).standard_normal((data.shape[1], LINES))
        self.index = SortedLines(self.data / self.norms[:, None], self.lines)

    def nearest(self, query_ids: np.ndarray, asked: np.ndarray, neighbours: int) -> Iterator[tuple[int, int, float]]:
        """The best of the block for each query: its id, the vector's id and their cosine."""
        asked = scaled(asked)
        norms = np.sqrt((asked * asked).sum(1))
        least = neighbours + 1 + int(ENOUGH * len(self.ids))
        for i, found in enumerate(self.index.candidates(asked / norms[:, None] @ self.lines, least)):
            found = found[self.ids[found] != query_ids[i]]
            cosine = (self.data[found] * asked[i]).sum(1) / (self.norms[found] * norms[i])
            for j in np.lexsort((self.ids[found], -cosine))[:neighbours]:
                yield int(query_ids[i]), int(self.ids[found[j]]), float(cosine[j])


def ids_and_matrix(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The columns vec_id and vector, whose vectors have one length."""
    rows = pa.Table.from_batches(parts)
    return rows.column("vec_id").to_numpy(), rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For the rows of ``vectors`` (vec_id, embedding) that are queries, their nearest others.

    Returns query_id, rank from 1, vec_id and score, ties to the smaller vec_id.
    Vectors that are null or zero, or hold nulls or values that aren't finite, take
    no part, nor do rows without an id. Of rows that repeat one, the smallest vector
    counts. Vectors are compared with those of their own length only.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
    rows = usable.select("vec_id", numbers.alias("vector"), is_query.alias("asks")).groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    blocks = max(1, -(-rows.count() // BLOCK))
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    columns = [F.size("vector").alias("length"), "vec_id", "vector"]
    data = rows.select(dealt.alias("block"), F.lit(False).alias("asks"), *columns)
    queries = rows.filter("asks").select(every.alias("block"), "asks", *columns)
    # A block's vectors come before the queries.
    met = data.unionByName(queries).repartition("length", "block").sortWithinPartitions("length", "block", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "block", "asks")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                *at, asks = keys[:, a].tolist()
                if at != key:
                    key, parts, block = at, [], None
                if not asks:
                    parts.append(batch.slice(a, b - a))
                    continue
                if parts:
                    block, parts = VectorBlock(*ids_and_matrix(parts)), []
                for start in range(a, b, QUERIES) if block else ():
                    asked = ids_and_matrix([batch.slice(start, min(QUERIES, b - start))])
                    found = list(block.nearest(*asked, neighbours))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"],
                    )

    found = map_batches(met, search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every fiftieth embedding among all."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
