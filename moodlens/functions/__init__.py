"""Column expressions: each takes and returns a ``Column``."""

from moodlens.functions.genres import (
    MAIN_GENRE_RULES,
    default_category,
    main_genre,
    split_genres,
    synth_description,
)
from moodlens.functions.parsing import (
    is_clean_epoch,
    parse_bigint,
    parse_digits_int,
    parse_double,
    parse_int,
    parse_iso_day,
    repair_epoch,
    strip_ws,
)
from moodlens.functions.scores import (
    MOOD_CUTS,
    MOODS,
    cyclic_year,
    date_to_ts,
    epoch_to_ts,
    intensity,
    mood_bucket,
)
from moodlens.functions.titles import drop_year_and_article, last_year, title_key, trailing_year, trim_spaces

__all__ = [
    "MAIN_GENRE_RULES",
    "MOODS",
    "MOOD_CUTS",
    "cyclic_year",
    "date_to_ts",
    "default_category",
    "drop_year_and_article",
    "epoch_to_ts",
    "intensity",
    "is_clean_epoch",
    "last_year",
    "main_genre",
    "mood_bucket",
    "parse_bigint",
    "parse_digits_int",
    "parse_double",
    "parse_int",
    "parse_iso_day",
    "repair_epoch",
    "split_genres",
    "strip_ws",
    "synth_description",
    "title_key",
    "trailing_year",
    "trim_spaces",
]
