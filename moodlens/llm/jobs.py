"""Named jobs: each operator over its whole table in ``data_dir``."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import (
    knn, licenses, lines, main_text, mixing, packing, quality, ranking, simhash, substrings, toxicity, url_filter, whitening,
)
from moodlens.plans.common import stage, store
from moodlens.streaming.sources import write_once

#: Site rules of the URL filter, as verdict, host and start of the path.
SITE_RULES = (
    url_filter.Rule("allow", "com/"),
    url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"),
    url_filter.Rule("block", "net/fr/"),
)

#: Bytes in a batch of rows for Python.
BATCH = "8m"

#: Labels with this remainder of the id's hash are kept for testing.
FOLDS = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir``, with the session set to hand rows to Python in small batches.

    A Python process needs several times the room of the texts in a batch.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Toxicity:
    """The classifier fitted on labels outside the test fold."""
    labels = table(spark, data_dir, "labels").where(~toxicity.held_out(F.col("doc_id"), FOLDS))
    return toxicity.train(table(spark, data_dir, "documents"), labels)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without passages that occur earlier, and how much goes."""
    return substrings.remove_repeats(table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of full token sequences."""
    packed = packing.pack_texts(table(spark, data_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    vectors = table(spark, data_dir, "embeddings")
    return knn.top_k(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that they or earlier documents have already, nearly equal ones included."""
    cleaned = lines.drop_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's site and path are allowed."""
    judged = url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, and where."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def store_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed rules of each document, stored for this and later policies."""
    return store(spark, data_dir, "corpus/quality_ledger", quality.ledger(table(spark, data_dir, "documents")))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document; the ledger behind them is stored."""
    judged = quality.judge(store_quality_ledger(spark, data_dir))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "failed",
    )


def compare_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule of it, how many documents fail the rule and how many fail no other.

    Shows which rule to loosen when a policy rejects too much.  Reads the ledger that
    ``judge_quality`` stored, and no texts; without one it is made first.
    """
    path = stage(spark, data_dir, "corpus/quality_ledger")
    entries = write_once(quality.ledger(table(spark, data_dir, "documents")), path)
    reports = [quality.ablations(entries, policy).select(F.lit(policy).alias("policy"), "*") for policy in quality.POLICIES]
    return reduce(DataFrame.unionByName, reports)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_report(table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a classifier that has not seen the labels of the test fold."""
    score = toxicity_model(spark, data_dir).score(F.col("text"))
    scored = table(spark, data_dir, "documents").select(
        "doc_id", toxicity.held_out(F.col("doc_id"), FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test questions."""
    return ranking.rank_documents(table(spark, data_dir, "benchmark"), table(spark, data_dir, "documents"), k=10)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    texts = table(spark, data_dir, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the first four principal components, and its distance from the mean.

    ``deviation`` is the squared distance times the square of ``n``; it is NULL where that exceeds a long.
    """
    vectors = whitening.whole_vectors(table(spark, data_dir, "embeddings"), "embedding", scale=256.0)
    model = whitening.fit(vectors.select("x"), k=4)
    sums = F.array(*[F.lit(s).cast("decimal(19,0)") for s in model.sums])
    apart = F.zip_with("x", sums, lambda x, s: (x * F.lit(model.n).cast("decimal(19,0)") - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.variances]).cast("array<double>")
    parts = F.posexplode(F.arrays_zip(model.whiten(F.col("x")).alias("whitened"), shares.alias("explained")))
    rows = vectors.select("vec_id", deviation.try_cast("long").alias("deviation"), parts.alias("at", "part"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("part.whitened").alias("whitened"), F.col("part.explained").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
