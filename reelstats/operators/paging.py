"""Catalogue pagination by ascending film id, with genre filters.

A filter is an arbitrary string. It matches films whose stored ``genres`` contains it as a literal
substring, except for ``all``, which matches every film.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    left,
    length,
    lit,
    row_number,
    sequence,
    struct,
    substr,
)

from reelstats.functions.parsing import page_number
from reelstats.functions.text import default_if_empty
from reelstats.operators.catalog import LISTING_COLUMNS, with_listing
from reelstats.operators.joins import join_lookup
from reelstats.operators.numbering import number_rows, range_offsets, with_value_range
from reelstats.scratch import checkpoint

PAGE_SIZE = 20
ALL_GENRES = "all"


def match_genre_filters(catalog: DataFrame, filters: DataFrame) -> DataFrame:
    """Pair each distinct ``genres`` string in the catalogue with each ``genre`` filter it contains.

    Filters are user input, so their number is unbounded, and testing every filter against every
    string would require a cross join. Instead, extract substrings at each position, using the
    lengths of the filters that start with that character, and equi-join them to the filters.
    """
    filters = filters.select("genre").filter(col("genre") != ALL_GENRES).distinct()
    filter_lengths = filters.select(
        left("genre", lit(1)).alias("initial"), length("genre").alias("length")
    ).distinct()
    # Include the position after the last character so that the empty filter matches.
    start_positions = explode(sequence(lit(1), length("genres") + 1)).alias("start")
    substrings = (
        catalog.select("genres")
        .distinct()
        .select("genres", start_positions)
        .withColumn("initial", substr("genres", "start", lit(1)))
        .join(filter_lengths, "initial")
        .select("genres", substr("genres", "start", "length").alias("genre"))
    )
    return join_lookup(substrings, filters, "genre").distinct()


def apply_genre_filters(catalog: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each catalogue row once per matching ``genre`` filter, including ``all``."""
    unfiltered = catalog.withColumn("genre", lit(ALL_GENRES))
    return catalog.join(matches, "genres").unionByName(unfiltered)


def count_pages(
    catalog: DataFrame, matches: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Count ``films`` and ``total_pages`` for each filter that matches at least one film."""
    genre_counts = catalog.groupBy("genres").count()
    return (
        apply_genre_filters(genre_counts, matches)
        .groupBy("genre")
        .agg(F.sum("count").alias("films"))
        .withColumn("total_pages", _page_number("films", page_size))
    )


def build_page_index(
    catalog: DataFrame, matches: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compute ``page_no``, ``slot`` and ``total_pages`` for each film and matching filter."""
    films = with_value_range(catalog.select("film_id", "genres"), "film_id", "id_range")
    entries = apply_genre_filters(films, matches).drop("genres")
    return number_rows(
        entries, ranges=["id_range"], order="film_id", within=["genre"]
    ).select(
        "genre",
        "film_id",
        _page_number("row_no", page_size).alias("page_no"),
        _page_slot(page_size).alias("slot"),
        _page_number("row_count", page_size).alias("total_pages"),
    )


def get_requested_pages(
    requests: DataFrame,
    catalog: DataFrame,
    genre_names: DataFrame,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the listing rows for each request's ``page`` and ``genre`` filter.

    A missing genre selects all films. The page number is clamped to the valid range. Films are
    counted per filter and id range, and only ranges that overlap a requested page get row numbers.
    """
    parsed_requests = requests.select(
        "request_id",
        default_if_empty(col("genre"), ALL_GENRES).alias("genre"),
        page_number(col("page")).alias("page"),
    )
    matches = checkpoint(match_genre_filters(catalog, parsed_requests))
    films = with_value_range(catalog, "film_id", "id_range")
    range_counts = apply_genre_filters(
        films.groupBy("genres", "id_range").count(), matches
    )
    ranges = checkpoint(range_offsets(range_counts, ["id_range"], within=["genre"]))
    page_counts = ranges.filter(col("first_row") == 1).select(
        "genre", _page_number("row_count", page_size).alias("total_pages")
    )
    pages = join_lookup(parsed_requests, page_counts, "genre").select(
        "request_id",
        "genre",
        least("page", "total_pages").alias("page_no"),
        "total_pages",
    )
    pages = checkpoint(pages)

    # Deduplicate the requested pages so that each is rendered only once.
    page_keys = ["genre", "page_no"]
    page_films = _get_films_on_pages(
        pages.select(page_keys).distinct(), films, range_counts, ranges, page_size
    )
    return pages.join(with_listing(page_films, genre_names), page_keys).select(
        "request_id", "slot", "page_no", "total_pages", *LISTING_COLUMNS, "family"
    )


def _get_films_on_pages(
    pages: DataFrame,
    films: DataFrame,
    range_counts: DataFrame,
    ranges: DataFrame,
    page_size: int,
) -> DataFrame:
    """Return the films for each ``genre`` and ``page_no``, with their ``slot``.

    ``range_counts`` lists the ``genres`` strings that make up each filter's ``ranges``.
    """
    range_keys = ["genre", "id_range"]
    first_page = _page_number("first_row", page_size)
    last_page = _page_number("last_row", page_size)
    overlaps_page = (col("genre") == col("asked")) & col("page_no").between(
        first_page, last_page
    )
    matched_ranges = ranges.join(
        pages.withColumnRenamed("genre", "asked"), overlaps_page, "left_semi"
    )

    # A struct join key also matches films with null genres, which appear only under ``all``.
    join_key = struct("genres", "id_range")
    offsets = range_counts.join(matched_ranges, range_keys).select(
        join_key.alias("part"), "genre", "first_row"
    )
    row_in_range = row_number().over(Window.partitionBy(*range_keys).orderBy("film_id"))
    return (
        films.withColumn("part", join_key)
        .join(offsets, "part")
        .withColumn("row_no", col("first_row") + row_in_range - 1)
        .withColumns(
            {
                "page_no": _page_number("row_no", page_size),
                "slot": _page_slot(page_size),
            }
        )
        .join(pages, ["genre", "page_no"], "left_semi")
    )


def _page_slot(page_size: int) -> Column:
    return ((col("row_no") - 1) % page_size + 1).cast("int")


def _page_number(position_col: str, page_size: int) -> Column:
    return ceil(col(position_col) / page_size)
