"""Shared inputs of the named jobs: raw tables and stored stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.sources import discard, load_table, materialize, materialize_only, stage_dir, write_and_reload

__all__ = ["discard", "materialize", "materialize_only", "raw", "stage", "store"]


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed raw table of ``data_dir`` with its declared schema."""
    return load_table(spark, data_dir, name)


def stage(spark: SparkSession, data_dir: str, name: str) -> str:
    """Default path of the stored stage ``name`` for inputs in ``data_dir``."""
    return stage_dir(spark, data_dir, name)


def store(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the stage ``name`` (replacing it) and return it read back."""
    return write_and_reload(spark, df, stage(spark, data_dir, name))
