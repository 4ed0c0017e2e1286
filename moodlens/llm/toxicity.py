"""A character n-gram classifier for toxic texts.

Texts are described by which character n-grams they contain.  Each n-gram is
scaled by its naive Bayes log-count ratio (how much more common it is in toxic
texts than in others) and a logistic regression is trained on the scaled
features.  Whole texts are scored, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.batches import parts
from moodlens.plans.common import materialize

ORDERS = (3, 4, 5)
BITS = 20


def grams(text: str | None) -> np.ndarray:
    """Hashed n-grams of the characters of the lower-cased text, in BITS bits each, repeats included."""
    data = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    found, rolling = [np.empty(0, np.uint32)], data
    for order in range(2, max(ORDERS) + 1):
        if len(rolling) < 2:
            break
        rolling = rolling[:-1] * np.uint32(0x01000193) + data[order - 1 :]
        if order in ORDERS:
            found.append((rolling * np.uint32(0x9E3779B1) + np.uint32(order)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS))
    return np.concatenate(found)


@dataclass(frozen=True)
class Toxicity:
    """A fitted classifier: a weight per hashed n-gram (0 for most) and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; NULL and empty texts have the intercept's."""
        weights, intercept = self.weights, self.intercept
        used = weights != 0

        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            sums = np.empty(len(texts))
            for k, text in enumerate(texts):
                ids = grams(text)
                sums[k] = weights[np.unique(ids[used[ids]])].sum()
            return pd.Series(1 / (1 + np.exp(-np.clip(sums + intercept, -500, 500))))

        return probability(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents whose labels are kept for testing; one without an id has no label and is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and other texts of a task have each n-gram."""
    seen = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        for label, own in batch.groupby("toxic")["grams"]:
            for grams_of_text in own:
                seen[int(label == 1)][grams_of_text] += 1
    gram = np.nonzero(seen.any(axis=0))[0]
    yield pd.DataFrame({"gram": gram, "toxic": seen[1][gram], "other": seen[0][gram]})


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000, max_features: int = 2_000,
          penalty: float = 0.0003) -> Toxicity:
    """Fit on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    At most about ``max_rows`` labelled documents are used, chosen by a hash of
    their id, so that training costs the same on any corpus.  Of their n-grams,
    the ``max_features`` with the strongest ratios for their frequency become
    features; an L1 ``penalty`` leaves most
    of them without weight, so that long texts do not gather noise.  Rows without an
    id or label are not used, and of a repeated label one is.  If only one label occurs,
    every text gets it; without any rows no text is toxic.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = labels.dropDuplicates(["doc_id"])
    share = max_rows / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(1_000_000 * share))

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in parts(batch["text"], 200, 300_000):  # n-grams take more room than their text
                part = batch.iloc[some]
                yield pd.DataFrame({"toxic": part["toxic"], "grams": [np.unique(grams(t)).astype(np.int32) for t in part["text"]]})

    rows = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(distinct, "toxic int, grams array<int>")
    )
    n = rows.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n_toxic, n_other = n["toxic"], n["all"] - n["toxic"]
    if not n_toxic or not n_other:
        return Toxicity(np.zeros(1 << BITS), 30.0 if n_toxic else -30.0)
    ratio = F.log((F.sum("toxic") + 1) / (n_toxic + 2)) - F.log((F.sum("other") + 1) / (n_other + 2))
    strongest = (
        rows.mapInPandas(_counts, "gram int, toxic long, other long")
        .groupBy("gram")
        .agg(ratio.alias("ratio"), F.sum(F.col("toxic") + F.col("other")).alias("n"))
        .where("n >= 5")
        .orderBy((F.abs("ratio") * F.sqrt("n")).desc(), "gram")
        .limit(max_features)
        .toPandas()
    )
    if strongest.empty:
        return Toxicity(np.zeros(1 << BITS), float(np.log(n_toxic / n_other)))
    chosen_grams = np.zeros(1 << BITS, bool)
    chosen_grams[strongest["gram"]] = True

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [g[chosen_grams[g]].astype(str) for g in batch["grams"]]
            yield pd.DataFrame({"label": batch["toxic"].astype(float), "grams": kept})

    counted = CountVectorizerModel.from_vocabulary(
        strongest["gram"].astype(str).tolist(), inputCol="grams", outputCol="present", binary=True
    )
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(strongest["ratio"]), inputCol="present", outputCol="features")
    table = materialize(rows.mapInPandas(present, "label double, grams array<string>"))
    vectors = scaled.transform(counted.transform(table.coalesce(4))).select("label", "features")
    model = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60
    ).fit(vectors)
    weights = np.zeros(1 << BITS)
    weights[strongest["gram"]] = model.coefficients.toArray() * strongest["ratio"].to_numpy()
    return Toxicity(weights, float(model.intercept))
