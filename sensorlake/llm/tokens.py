"""Batch tokenisation with a word-level cache, so frequent words are encoded only once."""

from __future__ import annotations

import json
import os
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sensorlake.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    iter_slices,
    unpack_binary,
)

# Lead bytes of every UTF-8 sequence that a regex engine may treat as whitespace.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_PLAIN_WORD = r"^ [^\s\p{Z}\p{C}]+$"
_WORDS_PER_STRING = 128
_BYTES_PER_CALL = 1 << 17
_MAX_CACHE_BYTES = 24 << 20


class Vocabulary(NamedTuple):
    """A tokenizer with its lookup tables and word cache.

    ``token_bytes`` holds each token's byte length and ``begins_word`` flags the bytes guaranteed to start a word.
    Both are ``None`` if tokens may span words. ``remembered`` is a size-limited, per-instance cache of encoded
    words and their token ids.
    """

    tokenizer: Tokenizer
    token_bytes: np.ndarray | None
    begins_word: np.ndarray | None
    remembered: list[pa.RecordBatch]


def load_vocabulary(path: str, special_tokens_as_text: bool = False) -> Vocabulary:
    """Load a ``tokenizers`` JSON file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    if special_tokens_as_text:
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        tokenizer = Tokenizer.from_str(json.dumps(config))
    if not _splits_at_words(config):
        return Vocabulary(tokenizer, None, None, [])
    token_to_id = tokenizer.get_vocab()
    token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
    token_bytes[list(token_to_id.values())] = [len(token) for token in token_to_id]
    begins_word = np.ones(256, bool)
    begins_word[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(ord(token["content"][0]) for token in config["added_tokens"]),
        ]
    ] = False
    return Vocabulary(tokenizer, token_bytes, begins_word, [])


def encode(vocabulary: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-text offsets, identical to encoding each full text without adding special tokens."""
    # Disable tokenizer parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    texts = texts.fill_null("")
    if vocabulary.token_bytes is None:
        return _encode_texts(vocabulary.tokenizer, texts)
    data, text_offsets = unpack_binary(texts)
    word_boundaries = _find_word_boundaries(data, text_offsets, vocabulary.begins_word)
    words = pack_binary(data, word_boundaries).dictionary_encode()
    token_ids, token_offsets = unpack_binary(
        _encode_with_cache(vocabulary, words.dictionary).take(words.indices), "<u4"
    )
    return token_ids, token_offsets[np.searchsorted(word_boundaries, text_offsets)]


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose regex splits at the whitespace before each word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and model["type"] == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, begins_word: np.ndarray
) -> np.ndarray:
    """Return the byte offsets that no token can span.

    These are text boundaries, the position before a word's leading space, and both sides of a newline before a word.
    """
    is_word_start = np.append(begins_word[data], False)
    # Trailing whitespace in one text must not attach to the first word of the next.
    is_word_start[text_offsets] = False
    is_line_break = (data == ord("\n")) & is_word_start[1:]
    is_boundary = np.append(
        ((data == ord(" ")) & is_word_start[1:]) | is_line_break, False
    )
    is_boundary[1:] |= is_line_break
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_with_cache(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    cache = pa.Table.from_batches(
        vocabulary.remembered, pa.schema({"word": pa.binary(), "ids": pa.binary()})
    )
    hit_indices = pc.index_in(cache["word"], words)
    cached_ids = cache["ids"].filter(hit_indices.is_valid())
    hit_indices = hit_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(words)), hit_indices)
    new_ids = _encode_words(vocabulary, words.take(miss_indices).cast(pa.string()))
    if cache.nbytes + new_ids.nbytes < _MAX_CACHE_BYTES:
        new_entries = pa.record_batch(
            {"word": words.take(miss_indices), "ids": new_ids}
        )
        vocabulary.remembered[:] = [
            pa.concat_batches([*vocabulary.remembered, new_entries])
        ]
    return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
        np.argsort(np.concatenate((hit_indices, miss_indices)))
    )


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Return each word's token ids packed into a binary value.

    Plain words are concatenated and encoded together, then separated using the byte lengths of their tokens.
    """
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    data, offsets = unpack_binary(words.filter(is_plain))
    concatenated = pack_binary(
        data, np.append(offsets[:-1:_WORDS_PER_STRING], offsets[-1])
    ).cast(pa.string())
    token_ids, _ = _encode_texts(vocabulary.tokenizer, concatenated)
    plain_ids = pack_binary(
        token_ids,
        np.searchsorted(sizes_to_offsets(vocabulary.token_bytes[token_ids]), offsets),
    )
    fallback_ids = pack_binary(
        *_encode_texts(vocabulary.tokenizer, words.filter(~is_plain))
    )
    return pa.concat_arrays([plain_ids, fallback_ids]).take(
        np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum()) - 1
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    id_arrays, token_counts = [np.zeros(0, "<u4")], []
    for row_slice in iter_slices(texts, _BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            texts[row_slice].to_pylist(), add_special_tokens=False
        )
        batch_ids = [encoding.ids for encoding in encodings]
        id_arrays.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
        token_counts += map(len, batch_ids)
    return np.concatenate(id_arrays), sizes_to_offsets(token_counts)
