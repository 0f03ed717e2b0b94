"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from reelstats.session import create_local_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score ids words start shingle key lines gone identity place fingerprint component_id "
    "shard_id slot_3 path n_bytes item_id size runs count cell has_letter"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "Two words",
    "It's  they'RE we'll\n\n  1234 5,6\tend   ",
    "naïve ÉCOLE straße 漢字かな 😀😀 a b  c 　 \u0085d \x1c\x00 é",
    "<|endoftext|> is plain text",
]


def make_random_text(seed, num_words):
    """Generate random text with little word overlap between seeds."""
    rng = random.Random(seed)
    word_chars = (
        rng.choices("aeioulnrstkm", k=rng.randint(2, 9)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def make_corpus_df(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame, adding any missing ``CONFLICTING_COLUMNS``."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_extra_columns_preserved(df, replaced=()):
    columns = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert df.select(*columns).distinct().collect() == [tuple(columns)]


def stored(data_dir, table_name, key_column="doc_id"):
    """Read an input table into a dict of rows keyed by ``key_column``."""
    return {
        row[key_column]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def read_document_texts(data_dir):
    return {
        doc_id: row["text"] for doc_id, row in stored(data_dir, "documents").items()
    }
