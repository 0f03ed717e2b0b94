"""Column expressions that format values for display."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    format_number,
    lit,
    nullif,
    replace,
    rint,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
)

from reelstats.functions.text import default_if_empty, strip

# Placeholders for missing values.
EMPTY_LIST_PLACEHOLDER = "-"
UNKNOWN = "Unknown"
UNKNOWN_GENRES = "未知"
UNSEGMENTED = "未归类 (Model D Missing)"

# Default genre display labels, for deployments without a genre_names table.
GENRE_LABELS = {
    "Action": "动作",
    "Adventure": "冒险",
    "Animation": "动画",
    "Comedy": "喜剧",
    "Crime": "犯罪",
    "Documentary": "纪录片",
    "Drama": "剧情",
    "Family": "家庭",
    "Fantasy": "奇幻",
    "Foreign": "外语",
    "History": "历史",
    "Horror": "恐怖",
    "Music": "音乐",
    "Mystery": "悬疑",
    "Romance": "爱情",
    "Science Fiction": "科幻",
    "Thriller": "惊悚",
    "TV Movie": "电视电影",
    "War": "战争",
    "Western": "西部",
}


def format_grouped_number(number: Column, decimals: int) -> Column:
    """Format a number with fixed decimals and thousands separators, e.g. ``1,250.00``."""
    # Adding zero normalizes -0.0 to 0.0.
    return format_number(number + 0.0, decimals)


def format_plain_number(number: Column, decimals: int) -> Column:
    """Format a number with fixed decimals and no thousands separators, e.g. ``1250.00``."""
    return replace(format_grouped_number(number, decimals), lit(","))


def dollars(amount: Column) -> Column:
    """Format as whole dollars, rounded half-even, e.g. ``$1,200``. Null becomes ``$0``."""
    return concat(lit("$"), format_grouped_number(rint(coalesce(amount, lit(0.0))), 0))


def fill_unknown(text: Column) -> Column:
    """Replace null with ``Unknown``. Empty strings are left unchanged."""
    return coalesce(text, lit(UNKNOWN))


def segment_label(cluster_name: Column) -> Column:
    """Return the segment name, or a placeholder if it is null or empty."""
    return default_if_empty(cluster_name, UNSEGMENTED)


def split_genres(genres: Column) -> Column:
    """Split a genre list on ``|`` or ``,`` and trim each value; null if genres are missing."""
    return when(
        ~genres.isin("", EMPTY_LIST_PLACEHOLDER),
        transform(split(genres, "[|,]"), strip),
    )


def main_genre(genres: Column) -> Column:
    """Return the first listed genre, or null if it is empty or genres are missing."""
    first_genre = strip(substring_index(substring_index(genres, "|", 1), ",", 1))
    return when(genres != EMPTY_LIST_PLACEHOLDER, nullif(first_genre, lit("")))


def format_genres(labels: Column) -> Column:
    """Join an array of genre labels into a comma-separated string."""
    return coalesce(array_join(labels, ", "), lit(UNKNOWN_GENRES))


def translate_genres(genres: Column, labels: Mapping[str, str]) -> Column:
    """Map a genre list to comma-separated display labels. Unmapped genres are left unchanged."""
    lookup = create_map(*[lit(text) for entry in labels.items() for text in entry])
    lookup = lookup.cast("map<string, string>")
    return format_genres(
        transform(
            split_genres(genres),
            lambda genre: coalesce(try_element_at(lookup, genre), genre),
        )
    )
