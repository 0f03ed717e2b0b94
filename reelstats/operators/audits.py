"""Data quality reports on what curation imputes, drops and changes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from reelstats.operators import features
from reelstats.operators.films import (
    AMOUNT_COLUMNS,
    MEASURE_COLUMNS,
    curate_movies,
    impute_amounts,
    positive_mean,
)
from reelstats.operators.joins import join_narrow_lookup
from reelstats.operators.ratings import (
    build_film_mapping,
    estimate_rating_partitions,
    repartition_ratings,
)

# Maximum difference, in dollars, at which stored and incoming amounts are considered equal.
AMOUNT_TOLERANCE = 0.01


def stage_counts(
    raw_movies: DataFrame,
    raw_credits: DataFrame,
    raw_links: DataFrame,
    raw_ratings: DataFrame,
) -> DataFrame:
    """Return the ``row_count`` of each ``stage``, from the raw inputs to the four model inputs."""

    def aggregate_counts(df: DataFrame, **count_exprs: Column) -> DataFrame:
        totals = df.agg(
            *[zeroifnull(count).alias(stage) for stage, count in count_exprs.items()]
        )
        return totals.unpivot([], list(count_exprs), "stage", "row_count")

    # Pre-aggregate ratings per movie to avoid shuffling the largest table.
    rating_counts = raw_ratings.groupBy("movie_id").count()
    mapped_count = F.sum(when(col("film_id").isNotNull(), col("count")))
    stage_dfs = [
        aggregate_counts(raw_movies, raw_movies=F.count("*")),
        aggregate_counts(raw_credits, raw_credits=F.count("*")),
        aggregate_counts(
            raw_links, raw_links=F.count("*"), valid_links=F.count("film_id")
        ),
        aggregate_counts(
            rating_counts.join(
                build_film_mapping(raw_links, raw_movies), "movie_id", "left"
            ),
            raw_ratings=F.sum("count"),
            ratings=mapped_count,
            model_a=mapped_count,
        ),
        aggregate_counts(
            curate_movies(raw_movies, raw_credits),
            movies=F.count("*"),
            model_b=count_if(features.is_revenue_candidate()),
            model_c=count_if(features.is_profit_candidate()),
            model_d=count_if(features.is_clusterable()),
        ),
    ]
    return reduce(DataFrame.union, stage_dfs)


def imputation_report(raw_movies: DataFrame) -> DataFrame:
    """Report each numeric column's value counts by sign, imputed row count and fill value."""

    def summarize_column(column: str) -> Column:
        value = col(column)
        nulls = count_if(value.isNull())
        zeros = count_if(value == 0)
        imputed, fill_value = (
            (zeros, positive_mean(column))
            if column in AMOUNT_COLUMNS
            else (nulls, lit(0.0))
        )
        return struct(
            lit(column).alias("column_name"),
            nulls.alias("null_rows"),
            zeros.alias("zero_rows"),
            count_if(value < 0).alias("negative_rows"),
            count_if(value > 0).alias("positive_rows"),
            imputed.alias("filled_rows"),
            fill_value.alias("fill_value"),
        )

    reports = array(*map(summarize_column, (*AMOUNT_COLUMNS, *MEASURE_COLUMNS)))
    return raw_movies.agg(reports.alias("reports")).select(inline("reports"))


def imputed_label_audit(raw_movies: DataFrame) -> DataFrame:
    """Count the random forests' training rows by whether budget and revenue were imputed."""
    imputed_flags = {
        f"{column}_filled": col(column).eqNullSafe(0) for column in AMOUNT_COLUMNS
    }
    is_profit_example = features.is_profit_example()
    return (
        impute_amounts(raw_movies.withColumns(imputed_flags))
        .groupBy(*imputed_flags)
        .agg(
            F.count("*").alias("films"),
            count_if(features.is_revenue_candidate()).alias("revenue_rows"),
            count_if(is_profit_example).alias("profit_rows"),
            count_if(is_profit_example & features.is_profitable()).alias(
                "profitable_rows"
            ),
        )
    )


def unmapped_ratings(
    raw_ratings: DataFrame, raw_links: DataFrame, films: DataFrame
) -> DataFrame:
    """Report rated movies that map to no film, with the ``reason``, link, and rating and user counts."""
    valid_line_no = when(col("film_id").isNotNull(), col("line_no"))
    links = raw_links.groupBy("movie_id").agg(
        max_by("film_id", valid_line_no).alias("film_id"), F.count("*").alias("lines")
    )
    ratings = raw_ratings.filter(col("movie_id").isNotNull())
    unmapped = join_narrow_lookup(
        ratings, build_film_mapping(raw_links, films), "movie_id", "left_anti"
    )
    unmapped_counts = (
        repartition_ratings(
            unmapped, estimate_rating_partitions(raw_ratings), "movie_id"
        )
        .groupBy("movie_id")
        .agg(F.count("*").alias("ratings"), count_distinct("user_id").alias("users"))
    )
    reason = (
        when(col("lines").isNull(), "no_link")
        .when(col("film_id").isNull(), "empty_link")
        .otherwise("unknown_film")
    )
    return unmapped_counts.join(links, "movie_id", "left").select(
        "movie_id", reason.alias("reason"), "film_id", "ratings", "users"
    )


def catalog_drift(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Preview a sync of ``facts`` to the catalog, returning each film's ``status`` and ``changed_columns``."""

    def has_changed(column: str) -> Column:
        incoming = col(f"fresh.{column}")
        stored = col(f"stored.{column}")
        is_different = ~incoming.eqNullSafe(stored)
        if column in AMOUNT_COLUMNS:
            return coalesce(F.abs(incoming - stored) > AMOUNT_TOLERANCE, is_different)
        return is_different

    value_columns = [column for column in facts.columns if column != "film_id"]
    joined = facts.select("film_id", struct(*value_columns).alias("fresh")).join(
        catalog.select("film_id", struct(*value_columns).alias("stored")),
        "film_id",
        "full",
    )
    is_matched = isnotnull("fresh") & isnotnull("stored")
    changed_columns = concat_ws(
        ",", *[when(is_matched & has_changed(name), name) for name in value_columns]
    )
    status = (
        when(isnull("stored"), "new")
        .when(isnull("fresh"), "lingering")
        .when(changed_columns != "", "changed")
        .otherwise("same")
    )
    return joined.select(
        "film_id", status.alias("status"), changed_columns.alias("changed_columns")
    )
