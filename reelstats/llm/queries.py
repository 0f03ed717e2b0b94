"""Queries that take ``(spark, data_dir)`` and run a corpus operator on a full table.

Vocabulary files are loaded from the directory set in the ``TOKENIZER_DIR`` variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, length, sha2, size

from reelstats.llm import bpe, language_id, quality, sharding, token_store
from reelstats.llm.corpus import (
    held_out,
    read_corpus_table,
    read_documents,
    read_trusted_doc_ids,
)
from reelstats.llm.decontamination import find_contamination
from reelstats.llm.line_dedup import remove_repeated_lines
from reelstats.llm.multi_index import build_index
from reelstats.llm.simhash import find_near_duplicate_groups
from reelstats.llm.substring_dedup import remove_repeated_substrings
from reelstats.llm.token_ids import build_text_encoder
from reelstats.llm.vocabulary import (
    BYTE_LEVEL_TOKENIZER,
    MULTILINGUAL_RANKS,
    read_ranks,
    get_tokenizer_path,
)
from reelstats.scratch import new_scratch_path

END_OF_DOCUMENT = 2
QUERY_ID_STRIDE = 50


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and hashes of the ids and bytes."""
    ranks = read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    encoded = bpe.encode_documents(
        read_documents(spark, data_dir), ranks, round_trip=True
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids_sha256", "decoded_sha256")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the index for the five nearest neighbours of every 50th id by cosine similarity."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip texts through a token store, returning offsets, token counts and checksums."""
    path = new_scratch_path(spark)
    encode = build_text_encoder(
        spark, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), END_OF_DOCUMENT
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    token_store.write_token_store(documents, path, encode, id_bytes=2)
    return token_store.read_token_store(spark, path, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items when they contain at least 80% of the item's 5-grams."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes.

    Returns each document's removed byte and span counts, and a hash of the remaining text.
    """
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_documents(spark, data_dir)
    vocabulary = list(read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS)))
    model = language_id.fit_language_model(documents.filter(~held_out()), vocabulary)
    predicted = language_id.identify_languages(documents, model)
    return predicted.select("doc_id", held_out(), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to size-bounded shards and read back their shard assignments."""
    assigned = sharding.assign_shards(read_corpus_table(spark, data_dir, "documents"))
    stored = sharding.write_shards(assigned, new_scratch_path(spark))
    return stored.select("doc_id", sharding.text_bytes(), *sharding.SHARD_COLUMNS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and count the removed lines."""
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_lines(texts, count_column="n_lines_removed")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify documents with a quality model fitted on training-split positives."""
    documents = read_documents(spark, data_dir)
    model = quality.fit_quality_model(documents, read_trusted_doc_ids(spark, data_dir))
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    scored = quality.score_documents(documents, model)
    return scored.select("doc_id", held_out(), "score", predicted)
