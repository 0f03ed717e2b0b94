import pytest
import tiktoken

from reelstats.llm.vocabulary import MULTILINGUAL_RANKS, read_ranks, get_tokenizer_path
from reelstats.llm.words import SPLIT_PATTERN
from tests.support import configured


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="session")
def merging_encoder(ranks):
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
