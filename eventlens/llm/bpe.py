"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from eventlens.llm.ragged import RaggedArray
from eventlens.llm.segment_cache import SegmentCache
from eventlens.llm.vocabularies import read_vocabulary

DEFAULT_FILE = "byte_bpe_50k.json"

# UTF-8 lead bytes of all control and whitespace characters.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]

WORDS_PER_CALL = 256


class Tokenizer:
    """A serializable tokenizer for Spark tasks. It never adds special tokens or truncates.

    ``version`` combines the name with a content hash, so editing the file changes the version.
    """

    def __init__(self, name: str, definition: bytes):
        self.version = f"{name}@{hashlib.sha256(definition).hexdigest()[:8]}"
        self._definition = definition.decode()
        settings = json.loads(definition)
        vocabulary = self._load().get_vocab()
        self.max_id = max(vocabulary.values())
        self._words = (
            _WordSplitter(settings, vocabulary)
            if _is_plain(settings, vocabulary)
            else None
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> Tokenizer:
        return cls(Path(path or DEFAULT_FILE).stem, read_vocabulary(path, DEFAULT_FILE))

    def encoder(self) -> Callable[[pa.Array], RaggedArray]:
        """Return a per-task function that encodes texts as token ids, treating null as empty."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._load()

        def encode(texts: pa.Array) -> RaggedArray:
            texts = [text or "" for text in texts.cast(pa.large_string()).to_pylist()]
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return RaggedArray.of_lists(
                pa.array([enc.ids for enc in encodings], pa.list_(pa.int32()))
            )

        return self._words.cached(encode) if self._words else encode

    def _load(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordSplitter:
    """Splits text at the context-independent token boundaries of a standard byte-level tokenizer.

    These occur before a space followed by a visible character, and after an ASCII letter followed by
    punctuation or whitespace. The resulting segments can be encoded independently and cached.
    """

    def __init__(self, settings: dict, vocabulary: dict[str, int]):
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._opens_word = np.zeros((256, 256), bool)
        self._opens_word[ord(" ")] = ~np.isin(np.arange(256), WHITESPACE_LEAD_BYTES)
        self._closes_word = np.zeros((256, 256), bool)
        delimiters = list((string.punctuation + string.whitespace).encode())
        self._closes_word[np.ix_(list(string.ascii_letters.encode()), delimiters)] = (
            True
        )
        for token in settings.get("added_tokens", []):
            content = token["content"].encode()
            self._token_bytes[token["id"]] = len(content)
            for pair in pairwise(content):
                self._closes_word[pair] = False

    def cached(
        self, encode: Callable[[pa.Array], RaggedArray]
    ) -> Callable[[pa.Array], RaggedArray]:
        cache = SegmentCache(
            lambda words: self._encode_each(RaggedArray.of_bytes(words), encode)
        )

        def encode_with_cache(texts: pa.Array) -> RaggedArray:
            text_bytes = RaggedArray.of_bytes(texts)
            byte_pairs = (
                text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
            )
            is_segment_start = np.zeros(len(text_bytes.values), bool)
            is_segment_start[:-1] = self._opens_word.take(byte_pairs)
            is_segment_start[1:] |= self._closes_word.take(byte_pairs)
            return cache.encode(text_bytes, is_segment_start)

        return encode_with_cache

    def _encode_each(
        self, words: RaggedArray, encode: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Encode each word, concatenating words at safe token boundaries to reduce call overhead."""
        starts = words.offsets[:-1]
        second_bytes = words.values.take(starts + 1, mode="clip")
        can_concat = (words.lengths() > 1) & self._opens_word[
            words.values[starts], second_bytes
        ]
        can_concat[::WORDS_PER_CALL] = False
        chunks = RaggedArray(
            words.values, np.append(starts[~can_concat], len(words.values))
        )
        ids = encode(chunks.to_binary()).values
        return RaggedArray(
            ids,
            np.searchsorted(self._token_bytes[ids].cumsum(), words.offsets, "right"),
        )


def _is_plain(settings: dict, vocabulary: dict[str, int]) -> bool:
    """Return whether this is a lossless byte-level tokenizer that uses the default split regex."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    return (
        settings.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(
            byte in vocabulary
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in settings.get("added_tokens", [])
        )
    )
