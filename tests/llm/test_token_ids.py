import random

import pyarrow as pa
from tokenizers import Tokenizer

from reelstats.llm.token_ids import build_text_encoder
from reelstats.llm.vocabulary import BYTE_LEVEL_TOKENIZER, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text


def test_batched_word_encoding_matches_full_text_encoding(spark):
    rng = random.Random(5)
    fragments = [*"   abstĠéß漢'1.\n\u00a0\u3000\ufffd", "the", "'re", "<|endoftext|>"]
    mixed_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(2000)]
    path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    encode = build_text_encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for texts in (
        ["12"],
        [" plain"],
        EDGE_CASE_TEXTS[1:],
        [make_random_text(1, 500)],
        mixed_texts,
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts, pa.binary())).to_pylist() == expected
