"""The explorer's queries; the selection is the caller's, with defaults.

The explorer reads the tuning sweep's predictions.  Their cluster column is never
used and they have exactly the scored titles with a year, so without a stored
table (``titles``) these queries take the rows from the metadata: they filter
first and score only what is left, or nothing where no score is asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from moodlens.operators import explore as ex
from moodlens.operators import histogram
from moodlens.operators.metadata import with_main_genre
from moodlens.operators.projections import drop_incomplete
from moodlens.operators.sentiment import score_sentiment
from moodlens.plans.clusters import tune_clusters
from moodlens.plans.common import materialize, raw, stage, store
from moodlens.plans.moods import metadata_source
from moodlens.sources import write_table

# Default selection of the explorer's result list.
GENRE = "Drama"
YEARS = (1960, 2015)
PATTERN = "harbor|ri[vb]er"
SEARCH_PATTERN = " harbor|ri[vb]er "
TOP_N = 50

#: Selections that are answered together unless the caller names others.
SELECTIONS = (
    ex.Selection(),
    ex.Selection("Documentary", (1980, 1999), n=500),
    ex.Selection("General", pattern="er$", n=10),
    ex.Selection("Horror", (2030, 2040)),
)


def unscored_titles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Metadata of the titles with a year, with their genre, and the id column."""
    _, meta, id_col = metadata_source(spark, data_dir)
    return with_main_genre(drop_incomplete(meta, ["release_year"])), id_col


def loaded_titles(
    spark: SparkSession, data_dir: str, choose: Callable[[DataFrame], DataFrame] = lambda titles: titles
) -> DataFrame:
    """The explorer's rows, defaults filled; ``choose`` filters them before they are scored."""
    titles, id_col = unscored_titles(spark, data_dir)
    lexicon = raw(spark, data_dir, "valence_lexicon")
    return ex.fill_defaults(score_sentiment(choose(titles), id_col, "description", lexicon))


def listed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explorer's rows without scores."""
    return ex.fill_defaults(unscored_titles(spark, data_dir)[0])


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled predictions with missing years as 0 and missing genres as ``Unknown``."""
    return loaded_titles(spark, data_dir)


def explore_titles(
    spark: SparkSession, data_dir: str, genre: str = GENRE, years: tuple[int, int] = YEARS, pattern: str = PATTERN,
    n: int = TOP_N, titles: DataFrame | None = None,
) -> DataFrame:
    """The result list of one selection, from the prediction table ``titles`` if one is given."""
    if titles is None:
        chosen = loaded_titles(
            spark, data_dir, lambda rows: ex.search_titles(ex.filter_genre_years(rows, genre, *years), pattern)
        )
    else:
        chosen = ex.fill_defaults(titles)
    return ex.explore(chosen, genre, years, pattern, n)


def stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictions that ``tune_clusters`` stored; that job runs first if there are none."""
    try:
        return spark.read.parquet(stage(spark, data_dir, "models/kmeans_predictions"))
    except AnalysisException:
        return tune_clusters(spark, data_dir)


def explore_selections(
    spark: SparkSession, data_dir: str, selections: Sequence[ex.Selection] = SELECTIONS
) -> DataFrame:
    """The result lists of several selections from the stored predictions.

    The lists, their headline figures and their score and year histograms are
    stored; a selection without titles has no rows in any of them.
    """
    titles = ex.fill_defaults(stored_predictions(spark, data_dir))
    lists = store(spark, data_dir, "explorer/selections", ex.explore_selections(titles, selections))
    write_table(ex.selection_kpis(lists, ["selection"]), stage(spark, data_dir, "explorer/selection_kpis"))
    write_table(histogram.score_histogram(lists, ["selection"]), stage(spark, data_dir, "explorer/selection_scores"))
    write_table(histogram.year_histogram(lists, ["selection"]), stage(spark, data_dir, "explorer/selection_years"))
    return lists


def genre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable genres in order, the first marked as default."""
    return ex.genre_list(listed_titles(spark, data_dir))


def genre_count(spark: SparkSession, data_dir: str, genre: str = GENRE) -> DataFrame:
    """Titles of the genre before year and title filters."""
    return ex.genre_count(listed_titles(spark, data_dir), genre)


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default year range."""
    return ex.year_bounds(listed_titles(spark, data_dir))


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows shown, mean score and newest year of the default result list."""
    return ex.selection_kpis(explore_titles(spark, data_dir))


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score histogram of the default result list."""
    return histogram.score_histogram(explore_titles(spark, data_dir))


def year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year histogram of the default result list."""
    return histogram.year_histogram(explore_titles(spark, data_dir))


def sort_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All loaded titles in the base order with their position."""
    return ex.sort_catalog(loaded_titles(spark, data_dir))


def search_titles(spark: SparkSession, data_dir: str, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Titles matching the search pattern."""
    titles = listed_titles(spark, data_dir)
    return ex.search_titles(titles, pattern).select(ex.id_column(titles), "title")


def filter_genre_years(
    spark: SparkSession, data_dir: str, genre: str = GENRE, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Titles of the genre within the years."""
    return loaded_titles(spark, data_dir, lambda titles: ex.filter_genre_years(titles, genre, *years))


def top_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest scores overall."""
    titles = loaded_titles(spark, data_dir)
    return ex.top_by_intensity(titles, TOP_N).select(
        "rank", ex.id_column(titles), "title", "genre", "release_year", "compound", "intensity"
    )


def explore_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genre's default result list."""
    return ex.explore_all_genres(materialize(loaded_titles(spark, data_dir)), TOP_N)


def genre_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score histogram of every genre's default result list."""
    return histogram.score_histogram(explore_all_genres(spark, data_dir), ["genre"])
