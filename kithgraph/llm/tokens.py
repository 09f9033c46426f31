"""Fast batch encoding with a byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

These tokenizers never merge across a space that follows a visible character. Texts are split at those spaces,
and each distinct word in a block is encoded once. Ordinary words are concatenated and passed to ``tiktoken``,
which is three times as fast with the same vocabulary; the rest fall back to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from kithgraph.llm.arrays import SPACE, binary_array, lengths_to_offsets, concat_ranges

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The regex that byte-level pre-tokenizers use to split text.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Short words that are safe to concatenate: a leading space, code points below 2,048, and a visible ASCII last byte.
ORDINARY_WORD = r"^ (?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF])*[!-~]$"
ORDINARY_WORD_BYTES = 128


def read_tokenizer_json(path: str | None = None) -> str:
    """Read and validate byte-level BPE tokenizer JSON, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE),
        encoding="utf-8",
    ) as file:
        tokenizer_json = file.read()
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        config["model"]["type"] != "BPE"
        or config["normalizer"]
        or not is_plain_byte_level
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE without a normalizer or a prefix space."
        )
    return tokenizer_json


def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points from U+0100 onward back to bytes. Visible Latin-1 bytes represent themselves."""
    escaped_bytes = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    return {0x100 + idx: byte for idx, byte in enumerate(escaped_bytes)}


class BlockEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        char_to_byte = _build_char_to_byte_map()
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): rank
            for token, rank in self._tokenizer.get_vocab(
                with_added_tokens=False
            ).items()
            if token not in self._added
        }
        self._ranked = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def _encode_words(
        self, words: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened token ids with each word's start offset and token count. ``eos_id`` is the last entry."""
        byte_lengths = pc.binary_length(words).to_numpy()
        is_ordinary = pc.match_substring_regex(words, ORDINARY_WORD).to_numpy(False) & (
            byte_lengths <= ORDINARY_WORD_BYTES
        )
        for token in self._added:
            is_ordinary &= ~pc.match_substring(words, token).to_numpy(False)
        fast_ids = self._ranked.encode_to_numpy(
            b"".join(words.filter(is_ordinary).to_pylist()).decode(),
            disallowed_special=(),
        )
        fast_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[fast_ids]),
            lengths_to_offsets(byte_lengths[is_ordinary]),
        )
        fallback_words = (
            word.decode(errors="replace")
            for word in words.filter(~is_ordinary).to_pylist()
        )
        fallback_ids = [
            *(
                self._tokenizer.encode(word, add_special_tokens=False).ids
                for word in fallback_words
            ),
            [eos_id],
        ]
        offsets = np.concatenate(
            (
                fast_offsets[:-1],
                len(fast_ids) + lengths_to_offsets(list(map(len, fallback_ids))),
            )
        )
        inverse = np.empty(len(words) + 1, np.int64)
        inverse[np.argsort(np.append(~is_ordinary, True), kind="stable")] = np.arange(
            len(inverse)
        )
        token_ids = np.concatenate(
            (
                fast_ids.view(np.int32),
                np.fromiter(chain.from_iterable(fallback_ids), np.int32),
            )
        )
        return token_ids, offsets[inverse], np.diff(offsets)[inverse]

    def encode(self, texts: list[bytes], eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the text offsets."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = (
            (data[1:] == SPACE) & (data[:-1] > SPACE) & (data[:-1] < 0x7F)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = binary_array(data, word_offsets).dictionary_encode()
        token_ids, starts, lengths = self._encode_words(dict_encoded.dictionary, eos_id)
        eos_positions = np.searchsorted(word_offsets, text_offsets[1:])
        word_indices = np.insert(
            dict_encoded.indices.to_numpy(), eos_positions, len(starts) - 1
        )
        text_starts = np.concatenate(
            ([0], eos_positions + np.arange(1, len(texts) + 1))
        )
        return (
            token_ids[concat_ranges(starts[word_indices], lengths[word_indices])],
            lengths_to_offsets(lengths[word_indices])[text_starts],
        )
