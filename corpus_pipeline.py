"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from reelstats.llm import bpe, decontamination, line_dedup, quality, simhash
from reelstats.llm.corpus import read_corpus_table, read_documents, read_trusted_doc_ids
from reelstats.llm.vocabulary import MULTILINGUAL_RANKS, read_ranks, get_tokenizer_path
from reelstats.scratch import scratch_table, staging_area


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Keep all if there are no trusted examples."""
    model = quality.fit_quality_model(docs, read_trusted_doc_ids(spark, sf_dir))
    return quality.filter_by_quality(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and recompute ``n_chars``.

    Exact duplicates end up with empty text, and null text stays null. Returns one row per id.
    """
    return line_dedup.remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and the decoded text.

    Null text produces no tokens.
    """
    ranks = read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    encoded = bpe.encode_documents(docs, ranks, round_trip=True)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_step) = STAGES
    with staging_area(spark) as stage:
        for _, step in cleaning_stages:
            docs = stage(step(spark, docs, sf_dir))
        return scratch_table(final_step(spark, docs, sf_dir))
