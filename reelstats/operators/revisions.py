"""Incremental chart totals, updated by retracting old catalogue values and adding new ones.

Per ``chart`` and ``item``, the totals count the ``initial`` films, the current ``films`` and those
in both sets (``kept``). Gains and losses derive from these, however often a film is updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when, zeroifnull

from reelstats.functions.display import main_genre

_SUM_COLUMNS = ("initial", "films", "kept", "budgets", "budget_sum")


def build_chart_items(films: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Unpivot each film's genre and segment into ``chart`` and ``item``, skipping missing items."""
    labelled = films.withColumn("genre", main_genre(col("genres"))).join(
        genre_names, "genre", "left"
    )
    item_exprs = {
        "genres": coalesce("genre_label", "genre"),
        "segments": col("cluster_name"),
    }
    return (
        labelled.withColumns(item_exprs)
        .unpivot(["film_id", "budget"], list(item_exprs), "chart", "item")
        .filter(col("item") != "")
    )


def compute_initial_totals(initial_items: DataFrame) -> DataFrame:
    """Compute totals from the :func:`build_chart_items` output for the initial catalogue."""
    return _aggregate_totals(
        _to_total_contributions(initial_items.withColumn("kept", lit(1))).withColumn(
            "initial", lit(1)
        )
    )


def update_totals(
    totals: DataFrame,
    old_rows: DataFrame,
    updates: DataFrame,
    initial_items: DataFrame,
    genre_names: DataFrame,
) -> DataFrame:
    """Return the totals after ``updates`` overwrite ``old_rows``, preserving each film's segment."""
    initial_flags = initial_items.select(
        "film_id", "chart", "item", lit(1).alias("kept")
    )
    initial_flags = initial_flags.join(updates, "film_id", "left_semi")

    def compute_contributions(films: DataFrame) -> DataFrame:
        items = build_chart_items(films, genre_names)
        return _to_total_contributions(
            items.join(initial_flags, ["film_id", "chart", "item"], "left")
        )

    new_rows = updates.join(
        old_rows.select("film_id", "cluster_name"), "film_id", "left"
    )
    retractions = compute_contributions(old_rows).withColumns(
        {name: -col(name) for name in _SUM_COLUMNS}
    )
    return _aggregate_totals(
        totals.select(retractions.columns)
        .union(retractions)
        .union(compute_contributions(new_rows))
    )


def summarize_changes(totals: DataFrame) -> DataFrame:
    """Return the film count, gains, losses and mean positive budget per chart item.

    Items with neither initial nor current films are excluded.
    """
    return totals.filter("initial > 0 OR films > 0").select(
        "chart",
        "item",
        "films",
        (col("films") - col("kept")).alias("films_gained"),
        (col("initial") - col("kept")).alias("films_lost"),
        try_divide(col("budget_sum").cast("double"), "budgets").alias("avg_budget"),
    )


def _to_total_contributions(items: DataFrame) -> DataFrame:
    # Use decimals so that retracting a value from a sum leaves no floating-point error.
    budget = when(col("budget") > 0, col("budget")).cast("decimal(38, 14)")
    return items.select(
        "chart",
        "item",
        lit(0).alias("initial"),
        lit(1).alias("films"),
        zeroifnull("kept").alias("kept"),
        budget.isNotNull().cast("int").alias("budgets"),
        budget.alias("budget_sum"),
    )


def _aggregate_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("chart", "item").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
