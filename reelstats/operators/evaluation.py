"""Holdout splits, cross-validation folds and model evaluation metrics."""

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from reelstats.functions.draws import SEED, random_int_below
from reelstats.session import get_target_parallelism

HELD_OUT_PERCENT = 20
FOLDS = 3

# Maximum chunk size when expanding a row's duplicate count back into rows.
COPIES_PER_RUN = 100_000


def with_split_columns(
    df: DataFrame,
    key_columns: Sequence[str],
    held_out_percent: int = HELD_OUT_PERCENT,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a random ``held_out`` flag and, for training rows, a random cross-validation ``fold``.

    Assignment depends only on ``key_columns`` and ``seed``, so rows with the same key share a split.
    """
    held_out = random_int_below(100, "hold-out", key_columns, seed) < held_out_percent
    fold = when(~held_out, random_int_below(num_folds, "fold", key_columns, seed))
    return df.withColumns({"held_out": held_out, "fold": fold})


def with_copy_numbers(df: DataFrame, run_length: int = COPIES_PER_RUN) -> DataFrame:
    """Add ``copy_no``, a zero-based index among duplicate rows that makes every row unique.

    Duplicates are counted and then exploded to avoid a sort. Large groups are split into chunks of
    at most ``run_length`` rows and distributed across tasks.
    """
    groups = df.groupBy(df.columns).agg((count("*") - 1).alias("last"))
    chunk_starts = explode(sequence(lit(0), "last", lit(run_length)))
    small_groups = groups.filter(col("last") < run_length).withColumn("first", lit(0))
    large_groups = groups.filter(col("last") >= run_length).withColumn(
        "first", chunk_starts
    )
    chunks = small_groups.union(
        large_groups.repartition(
            get_target_parallelism(df.sparkSession), *large_groups.columns
        )
    )
    copy_numbers = sequence("first", least("last", col("first") + run_length - 1))
    return chunks.select(*df.columns, explode(copy_numbers).alias("copy_no"))


def get_usable_folds(fold_sizes: Mapping[int | None, int]) -> list[int]:
    """Return the folds whose validation and training sets are both non-empty."""
    folds = sorted(fold for fold in fold_sizes if fold is not None)
    return folds if len(folds) > 1 else []


def select_best_params(
    scores: Mapping[Hashable, float | None], maximize: bool = False
) -> Hashable:
    """Return the parameters with the lowest score, or the highest if ``maximize`` is set.

    Ties go to the earliest candidate. If no candidate has a score, return the first one.
    """
    candidates = [params for params, score in scores.items() if score is not None]
    return (max if maximize else min)(
        candidates, key=scores.get, default=next(iter(scores))
    )


def rmse(label: Column, prediction: Column) -> Column:
    """Compute the root mean squared error over rows where both values are non-null."""
    error = label - prediction
    return sqrt(avg(error * error))


def r2(label: Column, prediction: Column) -> Column:
    """Compute the coefficient of determination (R-squared); null if the label has no variance."""
    error = label - prediction
    unexplained_fraction = try_divide(avg(error * error), var_pop(label))
    return when(F.min(label) < F.max(label), 1 - unexplained_fraction)


def accuracy(label: Column, prediction: Column) -> Column:
    """Compute the fraction of correct predictions."""
    return avg((label == prediction).cast("double"))


def weighted_f1(label: Column, prediction: Column) -> Column:
    """Compute the mean F1 score of classes 0 and 1, weighted by support."""

    def weighted_class_f1(class_id: int) -> Column:
        support = count_if(label == class_id)
        predicted_count = count_if(prediction == class_id)
        true_positives = count_if((label == class_id) & (prediction == class_id))
        return when(
            true_positives > 0,
            support * (2 * true_positives / (support + predicted_count)),
        ).otherwise(0.0)

    return try_divide(weighted_class_f1(0) + weighted_class_f1(1), count(label))
