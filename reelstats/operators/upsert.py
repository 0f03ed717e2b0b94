"""Column-wise upserts."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    concat_ws,
    count_if,
    lit,
    max_by,
    struct,
    when,
)


def upsert_by_key(
    target: DataFrame,
    updates: Sequence[DataFrame],
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert batches in order, inserting new keys and overwriting the columns each batch contains.

    Nulls overwrite like any other value, and keys are never deleted. With ``order_by``, the row
    with the greatest values in those columns takes precedence, even over a later batch. Without
    it, a duplicate key in the last batch is ambiguous and fails the query.

    All batches are merged in a single aggregation, so only one shuffle is needed.
    """
    sources = [target, *updates]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [df.withColumn("_layer", lit(index)) for index, df in enumerate(sources)],
    )
    source_index = col("_layer")
    precedence = struct(*order_by, source_index) if order_by else source_index

    def get_latest_value(column: str) -> Column:
        sources_with_column = [
            index for index, df in enumerate(sources) if column in df.columns
        ]
        return max_by(
            column, when(source_index.isin(sources_with_column), precedence)
        ).alias(column)

    merged = unioned.groupBy(*key).agg(
        count_if(source_index == len(updates)).alias("_updates"),
        *[get_latest_value(column) for column in target.columns if column not in key],
    )
    if not order_by:
        error_message = concat_ws(" ", lit("More than one update for key"), *key)
        merged = merged.filter(
            assert_true(col("_updates") <= 1, error_message).isNull()
        )
    return merged.select(*target.columns)
