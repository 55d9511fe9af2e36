"""Tokenize full texts using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from itertools import chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from faultsift.llm.arrays import (
    binary_array,
    list_array,
    get_text_buffers,
    iter_text_slices,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Bytes of text that a task encodes at a time.
ENCODE_BYTES = 5 << 20

# The cache of words and their token ids is cleared once it exceeds this size.
_MEMO_BYTES = 32 << 20

# Tokenizer output takes far more memory than its input, so encode in small chunks.
_TOKENIZER_CHUNK_BYTES = 64 << 10

_OTHER, _LETTER, _MARK, _SPACE = range(4)
_CHAR_CLASSES = {
    **dict.fromkeys(ascii_letters, _LETTER),
    **dict.fromkeys(punctuation, _MARK),
    **dict.fromkeys(" \n", _SPACE),
}
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))


class Encoder:
    """Encodes texts without added special tokens, and appends ``end_id`` to each.

    ``path`` is a vocabulary file on the driver and defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. Operators broadcast the encoder, so executors do not need the file.

    A plain byte-level vocabulary never merges across words, so each Python worker tokenizes a word
    once and caches its ids. Texts are encoded whole if they contain a special token or use another
    kind of vocabulary. In both cases the ids match the library's output.
    """

    def __init__(self, path: str | os.PathLike | None = None, end_id: int = 0) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Name a vocabulary file, or set TOKENIZER_DIR to its folder"
            )
        vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        tokenizer_json = vocab_path.read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        self._special = [token["content"] for token in settings["added_tokens"]]
        self._by_word = _encodes_word_by_word(settings)
        self.end_id = end_id
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text counts. ``texts`` must have no nulls."""
        if self._by_word:
            content, offsets = get_text_buffers(texts)
            word_offsets = self._word_cuts(texts, content, offsets)
            id_lists = self._remembered(binary_array(content, word_offsets))
            token_offsets = id_lists.offsets.to_numpy()[
                np.searchsorted(word_offsets, offsets)
            ]
        else:
            id_lists = self._through_library(texts)
            token_offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), token_offsets[1:], self.end_id)
        return ids, np.diff(token_offsets).astype(np.int64) + 1

    def _word_cuts(
        self, texts: pa.Array, content: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the offsets where the byte-level pre-tokenizer splits regardless of context."""
        byte_classes = np.frombuffer(
            content.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        before = byte_classes[:-1]
        after = byte_classes[1:]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = (before != _OTHER) & (before < after)
        # U+00C0 to U+07FF, identified by their UTF-8 lead byte, include no whitespace.
        is_boundary[2:-1] |= (
            (content[:-2] >= 0xC3)
            & (content[:-2] <= 0xDF)
            & (byte_classes[2:] == _SPACE)
        )
        for token in self._special:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _remembered(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _MEMO_BYTES:
            self._forget()
        dict_array = words.dictionary_encode()
        # Build the hash table from this batch's words and probe it with the much larger cache.
        matches = pc.index_in(self._words, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        new_words = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self._through_library(new_words.cast(pa.large_string()))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return self._word_ids.take(cache_indices).take(dict_array.indices)

    def _through_library(self, texts: pa.Array) -> pa.Array:
        # A task has one core, so tokenizer threads would only waste memory on per-thread caches.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, counts = [np.empty(0, self.id_type)], []
        for row_slice in iter_text_slices(texts, _TOKENIZER_CHUNK_BYTES):
            batch = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), self.id_type))
            counts += map(len, id_lists)
        return list_array(np.concatenate(ids), np.array(counts, np.int64))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))


def _encodes_word_by_word(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not settings["model"].get("dropout")
    )
