"""Corpus table readers and DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    lit,
    row_number,
    struct,
    to_json,
)

from reelstats.functions.draws import random_long
from reelstats.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from reelstats.sources.files import get_fs_and_path
from reelstats.sources.tables import table_path

FOLDS = 5
# A table below this size is usually one row group, which only one task can read.
SMALL_TABLE_BYTES = 32 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``labels`` or ``benchmark`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is a single small file."""
    documents = read_corpus_table(spark, data_dir, "documents")
    fs, path = get_fs_and_path(spark, table_path(data_dir, "documents"))
    status = fs.getFileStatus(path)
    if status.isFile() and status.getLen() < SMALL_TABLE_BYTES:
        return documents.repartition(spark.sparkContext.defaultParallelism)
    return documents


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def utf8_text() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def held_out() -> Column:
    """Flag documents in the 20% holdout set excluded from training. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0).alias("held_out")


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of every document labelled high quality, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~held_out()).select("doc_id")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. Keep all rows with null ids.

    The id column is checked first, so the text is only shuffled if there are duplicates.
    """
    docs_with_id = documents.filter(col("doc_id").isNotNull())
    if (
        docs_with_id.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return documents
    rank_col = unique_column_name(documents, "place")
    window = Window.partitionBy("doc_id").orderBy(desc("text"), to_json(struct("*")))
    deduped = docs_with_id.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) == 1
    )
    return deduped.drop(rank_col).union(documents.filter(col("doc_id").isNull()))


def sample_by_key_hash(df: DataFrame, key: str, max_rows: int, salt: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with distinct keys, selected by key hash.

    The hash cutoff is computed from the key column alone, so only sampled rows are shuffled.
    """
    key_hash = random_long(salt, [key])
    cutoff = (
        df.select(key_hash.alias("lot"))
        .orderBy("lot")
        .limit(max_rows)
        .agg(F.max("lot"))
        .first()
    )
    return df.filter(key_hash <= lit(cutoff[0])).dropDuplicates([key])


def size_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    weight: Column | int = 1,
) -> DataFrame:
    """Join to a narrow, materialized lookup table, counting its rows to choose the join strategy.

    The lookup is broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows. Otherwise both sides are
    shuffled, with a plan that lets adaptive query execution split skewed keys in ``facts``. Each
    lookup row counts as ``weight`` rows, to account for array columns.
    """
    if (lookup.agg(F.sum(lit(weight))).first()[0] or 0) <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(lookup), on, how)
    return join_lookup(facts, lookup, on, how)


def exclude_ids(
    documents: DataFrame, excluded_ids: DataFrame, id_expr: Column
) -> DataFrame:
    """Anti-join documents on ``id_expr`` to ``excluded_ids``, a materialized one-column table."""
    key = unique_column_name(documents, "identity")
    keyed_docs = documents.withColumn(key, id_expr)
    return size_aware_join(keyed_docs, excluded_ids.toDF(key), key, "left_anti").drop(
        key
    )
