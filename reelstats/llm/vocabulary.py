"""Utilities for loading public byte-level vocabularies."""

import base64
import os

import ahocorasick

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read one base64-encoded token and its rank per line. All 256 single bytes must be tokens.

    The file is read on the driver; executors receive its contents.
    """
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: it lacks some single bytes"
        )
    return ranks


def build_token_automaton(token_to_id: dict[bytes, int]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that reports the ids of all tokens in Latin-1-decoded bytes."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for token, token_id in token_to_id.items():
        automaton.add_word(token.decode("latin-1"), token_id)
    automaton.make_automaton()
    return automaton
