"""Exact top-k search as a Voronoi join.

Vectors belong to the cell of their nearest pivot.  A few numbers per cell (its
radius and the smallest distances to its pivot) bound every query's best scores
from below and each cell's scores from above, so queries are sent only to cells
that can hold one of their results, and scored there in blocks.  Large cells are
dealt into parts, which tasks search side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.plans.common import materialize

PIVOTS = 64
#: Vectors whose exact scores give every query a first bound; they are broadcast.
SAMPLE = 4096
#: Vectors of a cell, and queries, that are scored together.
DATA_BLOCK, QUERY_BLOCK = 1024, 512
#: Vectors in a part of a cell, about.
PART = 100_000


def _matrix(vectors: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(vectors, "<f8").reshape(-1, dims)


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each vector and its distance to the cell's pivot."""
    cell = np.argmin((pivots**2).sum(1) - 2 * vectors @ pivots.T, axis=1)
    return cell, np.sqrt(((vectors - pivots[cell]) ** 2).sum(1))


def _blocks(pivots: np.ndarray, parts: dict[int, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows of ``id, vector`` to blocks of at most DATA_BLOCK vectors of one cell, each in one of the cell's ``parts``."""

    def block(cell: int, own: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        ids, vectors = (np.concatenate(x) for x in zip(*own))
        ids = ids.astype("<i8").tobytes()
        return pd.DataFrame({"cell": [cell], "part": [zlib.crc32(ids) % parts[cell]], "ids": [ids], "vectors": [vectors.astype("<f8").tobytes()]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for at in range(0, len(batch), DATA_BLOCK):
                part = batch.iloc[at : at + DATA_BLOCK]
                ids, vectors = part["id"].to_numpy(), np.stack(part["vector"].to_numpy())
                cells, _ = _nearest(vectors, pivots)
                for cell in np.unique(cells):
                    own, new = waiting.setdefault(cell, []), cells == cell
                    if sum(len(x) for x, _ in own) + new.sum() > DATA_BLOCK:
                        yield block(cell, own)
                        own.clear()
                    own.append((ids[new], vectors[new]))
        for cell, own in waiting.items():
            if own:
                yield block(cell, own)

    return pack


def _summaries(data: DataFrame, pivots: np.ndarray, k: int) -> tuple[dict[int, np.ndarray], dict[int, int]]:
    """Per cell the ``k`` smallest distances to its pivot and, last, the largest; and how many vectors it has.

    Each batch gives a few small rows per cell.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cells, far = _nearest(np.stack(batch["vector"].to_numpy()), pivots)
                own = pd.DataFrame({"cell": cells, "far": far}).sort_values(["cell", "far"]).groupby("cell")
                small, most = own.head(k), own["far"].agg(far="max", n="size")
                yield pd.concat([small.assign(radius=False, n=0), most.reset_index().assign(radius=True)])[["cell", "far", "radius", "n"]]

    found = materialize(data.mapInPandas(summarise, "cell int, far double, radius boolean, n long"))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("far"))
    near = found.where("not radius").withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")
    most = found.where("radius").groupBy("cell").agg(F.max("far").alias("far"), F.sum("n").alias("n")).withColumn("radius", F.lit(True))
    rows = near.unionByName(most).toPandas().sort_values(["cell", "radius", "far"])
    cells = [(int(c), own) for c, own in rows.groupby("cell")]
    return {c: own["far"].to_numpy() for c, own in cells}, {c: int(own["n"].iloc[-1]) for c, own in cells}


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector: str = "embedding",
          scale: float | None = None) -> DataFrame:
    """``query_id, rank, vec_id, score``: every query's ``k`` largest inner products with other rows.

    ``is_query`` picks the queries; candidates are all rows but the query's own.
    Ties go to the smaller id.  With ``scale``, each component x becomes
    ``floor(scale * x)`` first, and scores are whole numbers (exact up to 2^53).
    Vectors that are NULL, empty, of another length than most or hold a NULL or
    non-finite component take no part, nor do rows without an id; a query with
    fewer than ``k`` candidates gets them all; no vectors give no rows.
    """
    value = F.transform(vector, lambda x: x.cast("double"))
    if scale is not None:
        value = F.transform(value, lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    data = vectors.where(finite & (F.size(vector) > 0) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), value.alias("vector"), is_query.alias("asks")
    )
    lengths = data.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = lengths["dims"] if lengths else 1
    data = materialize(data.where(F.size("vector") == dims))
    sample = data.orderBy(F.xxhash64("id"), "id").select("id", "vector").limit(SAMPLE).toPandas()
    sample_ids = sample["id"].to_numpy()
    sampled = np.stack(sample["vector"].to_numpy()) if len(sample) else np.zeros((1, dims))
    pivots = np.unique(sampled[:PIVOTS], axis=0)
    summaries, sizes = _summaries(data, pivots, k + 1)
    parts = {cell: n // PART + 1 for cell, n in sizes.items()}
    near = np.concatenate([f[:-1] for f in summaries.values()] or [np.zeros(0)])
    near_cell = np.repeat(list(summaries), [len(f) - 1 for f in summaries.values()]).astype(int)
    cells, radius = np.array(list(summaries), int), np.array([f[-1] for f in summaries.values()])

    def least(ids: np.ndarray, queries: np.ndarray, length: np.ndarray, to_pivot: np.ndarray) -> np.ndarray:
        """A score that each query's k-th result reaches for sure."""
        sure = np.full(len(queries), -np.inf)
        if len(near) > k:  # a query is one of these vectors itself, hence the (k + 1)-th best
            sure = np.partition(to_pivot[:, near_cell] - length * near, -(k + 1), axis=1)[:, -(k + 1)]
        if len(sample_ids) > k:
            scores = queries @ sampled.T
            scores[ids[:, None] == sample_ids] = -np.inf
            sure = np.maximum(sure, np.partition(scores, -k, axis=1)[:, -k])
        return sure - 1e-9 * np.abs(sure)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks of queries, once for each cell that can hold a result of one of them."""
        for batch in batches:
            for at in range(0, len(batch), QUERY_BLOCK):
                part = batch.iloc[at : at + QUERY_BLOCK]
                ids, queries = part["id"].to_numpy(), np.stack(part["vector"].to_numpy())
                length, to_pivot = np.sqrt((queries**2).sum(1))[:, None], queries @ pivots.T
                sure = least(ids, queries, length, to_pivot)
                most = to_pivot[:, cells] + length * radius
                can = most + 1e-9 * np.abs(most) >= sure[:, None]
                out = [(cells[j], parts[cells[j]], *(x[can[:, j]].tobytes() for x in (ids, queries, sure))) for j in np.nonzero(can.any(axis=0))[0]]
                yield pd.DataFrame(out, columns=["cell", "parts", "query_ids", "queries", "sure"])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The candidates that a block of data has for a block of queries, ``k`` for each query at most."""
        for batch in batches:
            for query_ids, queries, sure, ids, packed in batch.itertuples(index=False):
                asks, own = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                order = np.argsort(own)
                own = own[order]
                scores = _matrix(queries, dims) @ _matrix(packed, dims)[order].T
                good = (scores >= np.frombuffer(sure, "<f8")[:, None]) & (asks[:, None] != own)
                for row in np.nonzero(good.sum(axis=1) > k)[0]:
                    at = np.nonzero(good[row])[0]
                    good[row, at[np.argsort(-scores[row, at], kind="stable")[k:]]] = False
                row, at = np.nonzero(good)
                yield pd.DataFrame({"query_id": asks[row], "vec_id": own[at], "score": scores[row, at]})

    blocks = data.select("id", "vector").mapInPandas(_blocks(pivots, parts), "cell int, part int, ids binary, vectors binary")
    asked = data.where("asks").select("id", "vector").mapInPandas(
        send, "cell int, parts int, query_ids binary, queries binary, sure binary"
    )
    asked = asked.select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "query_ids", "queries", "sure")
    found = asked.join(blocks, ["cell", "part"]).drop("cell", "part").mapInPandas(score, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", F.col("score").cast("long" if scale is not None else "double").alias("score"))
