"""Feature vectors for clustering: sentiment, cyclic year and one-hot genre.

The encoding and scaling are an MLlib ``Pipeline`` (StringIndexer, OneHotEncoder,
VectorAssembler, StandardScaler), so the fitted model can be stored and
applied to new titles; an unseen genre then encodes as all zeros.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions import cyclic_year, main_genre
from moodlens.operators.projections import drop_incomplete

RAW_SLOTS = ("compound", "year_sin", "year_cos")


def index_category(col: str = "genre", out: str = "genre_idx") -> StringIndexer:
    """Category -> index by falling frequency, ties by name; an unseen value gets the last index."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="keep")


def one_hot(col: str = "genre_idx", out: str = "genre_vec") -> OneHotEncoder:
    """Index -> one-hot vector; the dropped last slot is the unseen one, so seen values keep a slot."""
    return OneHotEncoder(inputCols=[col], outputCols=[out], dropLast=True)


def assemble_features(cols=(*RAW_SLOTS, "genre_vec"), out: str = "raw_features") -> VectorAssembler:
    """Concatenate the numeric slots and the one-hot vector."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep")


def standardize(col: str = "raw_features", out: str = "vec") -> StandardScaler:
    """Z-score every slot by the sample deviation; a constant slot scales to 0."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=True, withStd=True)


def feature_pipeline() -> Pipeline:
    """Index, one-hot, assemble and standardise, as one fitted unit."""
    return Pipeline(stages=[index_category(), one_hot(), assemble_features(), standardize()])


def feature_inputs(scored: DataFrame) -> DataFrame:
    """Scored titles with a year, plus ``genre``, ``year_sin`` and ``year_cos``."""
    sin_y, cos_y = cyclic_year("release_year")
    return (
        drop_incomplete(scored, ["release_year"])
        .withColumn("genre", main_genre("categories"))
        .withColumn("year_sin", sin_y)
        .withColumn("year_cos", cos_y)
    )


def fit_features(inputs: DataFrame) -> PipelineModel:
    """Fit the encoding and scaling on prepared inputs (see :func:`feature_inputs`)."""
    return feature_pipeline().fit(inputs)


def apply_features(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Add ``vec`` (scaled vector) and ``features`` (the same as an array)."""
    return model.transform(inputs).withColumn("features", vector_to_array("vec"))


def genre_index(inputs: DataFrame) -> DataFrame:
    """Each genre's title count and one-hot slot (count descending, then name)."""
    counts = inputs.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))
    order = Window.orderBy(F.col("titles").desc(), F.col("genre").asc())
    return counts.withColumn("slot", (F.row_number().over(order) - 1).cast("int"))


def feature_moments(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Mean and sample deviation of every raw slot, as fitted by the scaler."""
    indexer = model.stages[0]
    scaler = model.stages[-1]
    names = [*RAW_SLOTS, *indexer.labels]
    rows = [
        (i, name, float(scaler.mean[i]), float(scaler.std[i]))
        for i, name in enumerate(names[: len(scaler.mean)])
    ]
    return spark.createDataFrame(rows, "slot int, name string, mean double, std double")
