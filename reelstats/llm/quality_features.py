"""Language-agnostic text features for the quality classifier."""

import unicodedata
import zlib

import numpy as np

# Sentence punctuation and common whitespace are classified directly, the rest by Unicode category.
_CHARACTER_TO_CLASS = {
    "\n": 0,
    " ": 1,
    "\t": 1,
    "\r": 1,
    ".": 2,
    ",": 2,
    "!": 3,
    "?": 3,
}
_CATEGORY_TO_CLASS = {"Z": 1, "Lu": 4, "L": 5, "M": 5, "N": 6, "P": 7, "S": 8, "C": 9}
NUM_CHARACTER_CLASSES = 10
MAX_WORD_LENGTH = 24
WORD_BUCKETS = 256
NUM_FEATURES = NUM_CHARACTER_CLASSES**2 + MAX_WORD_LENGTH + WORD_BUCKETS + 2
# Down-weight word features: they vary far more across high-quality texts than character classes.
WORD_SCALE = 0.15


class TextFeatureExtractor:
    """Converts full texts to vectors of ``NUM_FEATURES`` values in [0, 1].

    The features are square roots of the relative frequencies of character-class bigrams, word
    lengths and hashed words, followed by the duplicate ratios of lines and word bigrams.
    """

    def __init__(self):
        self._classes = np.full(0x110000, -1, np.int8)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        return np.array([self._measure(text) for text in texts], np.float32).reshape(
            -1, NUM_FEATURES
        )

    def _measure(self, text: bytes) -> np.ndarray:
        classes = self._classify(text.decode(errors="replace"))
        words = text.lower().split()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
        lines = [line for line in text.splitlines() if line.strip()]
        word_bigrams = (hashes[:-1] << 31 ^ hashes[1:]).tolist()
        return np.concatenate(
            [
                _sqrt_frequencies(
                    classes[:-1] * NUM_CHARACTER_CLASSES + classes[1:],
                    NUM_CHARACTER_CLASSES**2,
                ),
                WORD_SCALE
                * _sqrt_frequencies(
                    np.minimum(lengths, MAX_WORD_LENGTH) - 1, MAX_WORD_LENGTH
                ),
                WORD_SCALE * _sqrt_frequencies(hashes % WORD_BUCKETS, WORD_BUCKETS),
                [_duplicate_ratio(lines), _duplicate_ratio(word_bigrams)],
            ]
        )

    def _classify(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        classes = self._classes[code_points]
        if (classes < 0).any():
            for code_point in np.unique(code_points[classes < 0]):
                self._classes[code_point] = _character_class(chr(code_point))
            classes = self._classes[code_points]
        return classes


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    category_class = _CATEGORY_TO_CLASS.get(category, _CATEGORY_TO_CLASS[category[0]])
    return _CHARACTER_TO_CLASS.get(character, category_class)


def _sqrt_frequencies(values: np.ndarray, num_bins: int) -> np.ndarray:
    return np.sqrt(np.bincount(values, minlength=num_bins) / max(len(values), 1))


def _duplicate_ratio(items: list) -> float:
    return 1 - len(set(items)) / len(items) if items else 0.0
