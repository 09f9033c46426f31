"""Feature extraction for the quality classifier: text shape, hashed words and hashed letter trigrams."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from operator import eq

import numpy as np

# Words and trigrams each get 2 ** BUCKET_BITS hash buckets, in consecutive ranges.
BUCKET_BITS = 18
NUM_BUCKETS = 2 << BUCKET_BITS

# Byte classes for bigram counts. Other symbols form one extra class; non-ASCII bytes map to the first class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-?",
)
_BYTE_CLASS_TABLE = bytes(
    (
        0
        if byte > 0x7F
        else next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES)
                if byte in members
            ),
            len(_BYTE_CLASSES),
        )
    )
    for byte in range(256)
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_LOWERCASE_LETTERS_TABLE = bytes(
    byte if _BYTE_CLASS_TABLE[byte] < 2 else 0x20 for byte in range(256)
).lower()


def extract_shape_features(text: bytes) -> np.ndarray:
    """Return square roots of byte-class bigram and word/line repetition ratios, plus a scaled log word count.

    Ratios are shrunk towards 0 for very short texts, which have too little data for reliable estimates.
    """
    class_ids = np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8)
    bigram_counts = np.bincount(
        class_ids[:-1] * _NUM_BYTE_CLASSES + class_ids[1:],
        minlength=_NUM_BYTE_CLASSES**2,
    )
    words, lines = text.split(), text.splitlines()
    word_counts = Counter(words)
    repeat_counts = (
        max(word_counts.values(), default=1) - 1,
        len(words) - len(word_counts),
        sum(map(eq, words, words[1:])),
    )
    duplicate_line_bytes = sum(map(len, lines)) - sum(map(len, set(lines)))
    ratios = np.concatenate(
        (
            bigram_counts / (len(text) + 32),
            np.array(repeat_counts) / (len(words) + 4),
            [duplicate_line_bytes / (len(text) + 32)],
        )
    )
    return np.append(np.sqrt(ratios), math.log1p(len(words)) / 16)


def hash_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for a text's lowercased alphabetic words and for its byte trigrams of letters and spaces."""
    words = text.translate(_LOWERCASE_LETTERS_TABLE).split()
    letters = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    hash_arrays = (
        np.fromiter(map(zlib.crc32, words), np.uint32),
        letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:],
    )
    word_buckets, trigram_buckets = (
        hashes * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS for hashes in hash_arrays
    )
    return word_buckets, trigram_buckets + NUM_BUCKETS // 2


def smoothed_mean(values: np.ndarray) -> np.ndarray:
    """Return the mean over a text's n-grams, smoothed with four zero-valued pseudo-observations."""
    return values.sum(axis=0) / (len(values) + 4)


def apply_substitution_cipher(text: bytes) -> bytes:
    """Permute the text's non-uppercase alphabet to produce gibberish with the same shape."""
    decoded = text.decode(errors="replace")
    letters = sorted(
        letter for letter in set(decoded) if letter.isalpha() and not letter.isupper()
    )
    rng = random.Random(zlib.crc32(text))
    shuffled = sorted(letters, key=lambda letter: (len(letter.encode()), rng.random()))
    return decoded.translate(dict(zip(map(ord, letters), shuffled))).encode()
