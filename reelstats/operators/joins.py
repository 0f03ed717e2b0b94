"""Join helpers for data with skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    sequence,
    xxhash64,
)

from reelstats.functions.draws import random_int_below

# At this size, a lookup table with two ids per row takes about 64 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000
NUM_SALT_BUCKETS = 32

# Spark caps a Bloom filter at 8 MB. With this many ids, the false positive rate reaches 50%.
MAX_SCREENED_IDS = 16_000_000


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table so that adaptive query execution (AQE) can split the facts' hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A lookup that
    was just grouped by the join key needs no shuffle, which would leave the hot key in one task.
    Recomputing its key hides that partitioning from the planner. Spark can still broadcast a small side.
    """
    return facts.join(lookup.withColumn(on, greatest(on, on)), on, how)


def join_narrow_lookup(
    facts: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Apply :func:`join_lookup` to a lookup with one narrow row per key, without sorting the facts.

    In a shuffle hash join, each task hashes its lookup partition and streams the facts, so memory use
    does not grow with a hot key. The hint is skipped if Spark would broadcast the lookup.
    """
    estimated_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes > lookup.sparkSession._jconf.autoBroadcastJoinThreshold():
        lookup = lookup.hint("shuffle_hash")
    return join_lookup(facts, lookup, on, how)


def prefilter_by_lookup(facts: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Prefilter facts at scan time with a Bloom filter of a stored lookup's integer ids.

    Matching rows are never dropped, but false positives remain, so an inner join must follow. Spark
    injects this runtime filter automatically only when one side of a join has a selective predicate.
    """
    id_count = lookup.count()
    if not 0 < id_count <= MAX_SCREENED_IDS:
        return facts
    # PySpark does not expose the two Catalyst expressions that build and probe the filter.
    sql = facts.sparkSession._jvm.org.apache.spark.sql
    expressions = sql.catalyst.expressions
    expr_utils = sql.classic.ExpressionUtils
    key_hash = expr_utils.expression(xxhash64(col(on).cast("bigint"))._jc)
    bloom_agg = expressions.aggregate.BloomFilterAggregate(key_hash, id_count)
    bloom_filter = lookup.agg(
        Column(expr_utils.column(bloom_agg)).alias("bloom")
    ).scalar()
    might_contain = expressions.BloomFilterMightContain(
        expr_utils.expression(bloom_filter._jc), key_hash
    )
    return facts.filter(Column(expr_utils.column(might_contain)))


def join_stream_lookup(
    stream: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a stateful stream, for which AQE is disabled, to a narrow static table.

    A small lookup is broadcast. A larger one uses a salted join: the lookup is replicated
    ``NUM_SALT_BUCKETS`` times, and each key's stream rows are distributed across the salt buckets.
    """
    if lookup.count() <= max_broadcast_rows:
        return stream.join(broadcast(lookup), on, how)
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    salted_stream = stream.withColumn(
        "_salt", random_int_below(NUM_SALT_BUCKETS, "salt", stream.columns)
    )
    return salted_stream.join(salted_lookup.hint("merge"), [on, "_salt"], how).drop(
        "_salt"
    )
