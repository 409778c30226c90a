"""Exact tokenization of full texts using a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelmood.llm.units import Texts, to_binary_array, flatten_bytes
from reelmood.runtime import share

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32

# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Broadcast[Encoder]:
    """Broadcast a tokenizer, defaulting to the byte-level one in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return share(spark, Encoder(tokenizer_path.read_text(encoding="utf-8")))


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the whitespace before a word, and never merges a
    word with a trailing comma or full stop, so each distinct word is encoded once and cached.
    Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, including the end offset."""
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._cuts(np.frombuffer(data, np.uint8), text_offsets)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_words = pa.array(self._ids_of(distinct_words), pa.large_binary())
        ids, id_offsets = flatten_bytes(encoded_words.take(words.indices))
        return (
            np.frombuffer(ids, np.uint32),
            id_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _begins_word(self) -> np.ndarray:
        """Lookup table of whether it is safe to split before the whitespace preceding each byte."""
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_splittable = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["rstrip"] or {*token["content"]} & {*" \n,."}
                for token in added_tokens
            )
        )
        is_word_start = np.full(256, is_splittable)
        is_word_start[
            _WHITESPACE_LEAD_BYTES
            + [token["content"].encode()[0] for token in added_tokens]
        ] = False
        return is_word_start

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        whitespace_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[whitespace_offsets] = self._begins_word[
            data[whitespace_offsets + 1]
        ]
        # Ignore the lookahead from a text's last byte, since it reads into the next text.
        is_split_point[text_offsets - 1] = False
        punct_offsets = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        is_split_point[punct_offsets] = (
            _IS_ASCII_LETTER[data[punct_offsets - 1]] & self._begins_word.any()
        )
        is_split_point[text_offsets] = True
        return np.flatnonzero(is_split_point)

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        token_ids = list(map(self._cache.get, words))
        cache_misses = [i for i, ids in enumerate(token_ids) if ids is None]
        texts = [words[i].decode(errors="replace") for i in cache_misses]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for i, encoding in zip(cache_misses, encodings):
            token_ids[i] = array("I", encoding.ids).tobytes()
            if (
                len(self._cache) < MAX_CACHED_WORDS
                and len(words[i]) <= MAX_CACHED_WORD_BYTES
            ):
                self._cache[words[i]] = token_ids[i]
        return token_ids
