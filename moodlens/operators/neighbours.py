"""Exact nearest neighbours of feature vectors without comparing all pairs.

Every row belongs to the cell of its nearest pivot.  By the triangle inequality the
distance from a row to a pivot, less or plus the cell's radius, bounds its distances
to the cell's rows.  So each row knows how far its k-th neighbour can be at most and
is compared only with cells that can hold a nearer one.  Cells are dealt into blocks
of bounded size, so many equal rows make more blocks, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.sources import materialize

PIVOTS = 128
#: Rows of a block.
BLOCK = 512
#: Distances are compared in this many decimals.
DECIMALS = 6


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From each row of ``a`` to each of ``b``; the same both ways, and 0 for equal rows."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        total += (x[:, None] - y) ** 2
    return np.sqrt(total)


def nearest(rows: DataFrame, k: int = 10, id_column: str = "show_id", features: str = "features") -> DataFrame:
    """``id, rank, other, distance``: for each row the ``k`` others at the smallest Euclidean distance.

    Ids are unique; ties go to the smaller one.  With ``k`` other rows or fewer, all
    are listed.
    """
    rows = materialize(rows.select(F.col(id_column).alias("id"), F.col(features).alias("features")))
    id_type = rows.schema["id"].dataType.simpleString()
    pivots = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()["features"]
    if not len(pivots):
        return rows.sparkSession.createDataFrame([], f"id {id_type}, rank int, other {id_type}, distance double")
    pivots = np.unique(np.stack(pivots.to_numpy()), axis=0)

    @F.pandas_udf("cell int, far double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        apart = _distances(np.stack(vectors.to_numpy()), pivots) if len(vectors) else np.zeros((0, 1))
        return pd.DataFrame({"cell": apart.argmin(axis=1), "far": apart.min(axis=1)})

    placed = materialize(rows.withColumn("at", place("features")).select("id", "features", "at.*"))
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("radius")).toPandas()
    centres, radius, count = pivots[cells["cell"]], cells["radius"].to_numpy(), cells["n"].to_numpy()
    slack = 10.0**-DECIMALS

    @F.pandas_udf("array<int>")
    def reachable(vectors: pd.Series) -> pd.Series:
        """Cells that may hold one of a row's neighbours."""
        if not len(vectors):
            return pd.Series([], dtype=object)
        apart = _distances(np.stack(vectors.to_numpy()), centres)
        most = apart + radius
        order = np.argsort(most, axis=1)
        enough = (np.cumsum(count[order], axis=1) > k).argmax(axis=1)  # k others and the row itself
        bound = np.take_along_axis(most, order, axis=1)[np.arange(len(apart)), enough]
        bound[count.sum() <= k] = np.inf
        return pd.Series([cells["cell"].to_numpy()[near] for near in apart - radius <= bound[:, None] + slack])

    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)).cast("int")
    sizes = rows.sparkSession.createDataFrame(cells[["cell", "n"]])
    own = F.sort_array(F.collect_list(F.struct("id", "features")))
    blocks = placed.join(sizes, "cell").groupBy("cell", part.alias("part")).agg(own.alias("rows")).drop("part")
    asking = placed.select("id", "features", F.explode(reachable("features")).alias("cell"))
    sizes = materialize(asking.groupBy("cell").agg(F.count(F.lit(1)).alias("n")))
    queries = asking.join(sizes, "cell").groupBy("cell", part.alias("part")).agg(own.alias("queries")).drop("part")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for queries, others in zip(batch["queries"], batch["rows"]):
                ids, other_ids = (np.array([r["id"] for r in side], object) for side in (queries, others))
                apart = _distances(*(np.stack([r["features"] for r in side]) for side in (queries, others))).round(DECIMALS)
                apart[ids[:, None] == other_ids] = np.inf
                best = np.argsort(apart, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(apart, best, axis=1)
                row, at = np.nonzero(found < np.inf)
                yield pd.DataFrame({"id": ids[row], "other": other_ids[best[row, at]], "distance": found[row, at]})

    found = queries.join(blocks, "cell").select("queries", "rows").mapInPandas(compare, f"id {id_type}, other {id_type}, distance double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("id", "rank", "other", "distance")
