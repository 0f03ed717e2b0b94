"""Hashed TF-IDF vectors of a film's genres and keywords."""

from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    isnotnull,
    posexplode_outer,
    unwrap_udt,
)

from reelstats.scratch import checkpoint

NUM_TERM_BUCKETS = 300

# Splitting only on whitespace produces tokens that span list items, such as "action|science".
WHITESPACE_PATTERN = r"\s"
LIST_SEPARATOR_PATTERN = r"\s*[|,]\s*"


def with_tokens(films: DataFrame, separator: str = WHITESPACE_PATTERN) -> DataFrame:
    """Add ``tokens`` by lowercasing ``text`` and splitting it on the ``separator`` regex.

    Empty tokens produced by adjacent separators are retained.
    """
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="tokens", pattern=separator, minTokenLength=0
    )
    return tokenizer.transform(films)


def explode_tokens(tokenized: DataFrame) -> DataFrame:
    """Return one row per film and token, with its 1-based position in the text as ``token_no``."""
    # With plain posexplode, Spark first filters out empty arrays, tokenizing each text three times.
    tokens = tokenized.select(
        "film_id", posexplode_outer("tokens").alias("position", "token")
    )
    return tokens.filter(isnotnull("position")).select(
        "film_id", (col("position") + 1).alias("token_no"), "token"
    )


def with_tf_idf(tokenized: DataFrame, num_buckets: int = NUM_TERM_BUCKETS) -> DataFrame:
    """Replace ``tokens`` with the sparse vectors ``term_counts`` and ``term_weights``."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="term_counts", numFeatures=num_buckets
    )
    term_counts = checkpoint(hashing_tf.transform(tokenized).drop("text", "tokens"))
    if term_counts.isEmpty():
        return term_counts.withColumn("term_weights", col("term_counts"))
    return (
        IDF(inputCol="term_counts", outputCol="term_weights")
        .fit(term_counts)
        .transform(term_counts)
    )


def explode_term_weights(tf_idf: DataFrame) -> DataFrame:
    """Return one row per film and non-empty hash bucket, with ``term_count`` and ``weight``."""
    counts = unwrap_udt("term_counts")
    weights = unwrap_udt("term_weights")
    # IDF preserves a sparse vector's indices, even for zero weights, so the vectors stay aligned.
    entries = arrays_zip(
        counts["indices"].alias("bucket"),
        counts["values"].cast("array<int>").alias("term_count"),
        weights["values"].alias("weight"),
    )
    return tf_idf.select("film_id", inline(entries))
