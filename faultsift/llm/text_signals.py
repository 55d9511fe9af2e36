"""Language-agnostic, document-level features for training a text quality model."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from faultsift.llm.arrays import Words, lengths_to_segment_ids, get_text_buffers

_BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "brackets": b"|<>[]{}",
    "symbols": b"#$%&*^~_\\",
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)

# Word n-gram sizes used for the repetition signals.
_NGRAM_SIZES = (1, 2, 5)

SIGNALS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_words_per_line",
    "word_length",
    "short_words",
    "long_words",
    "stutters",
    "repeated_lines",
    *(f"repeated_{length}_grams" for length in _NGRAM_SIZES),
)

# An odd multiplier that spreads word ids over all 64 bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``SIGNALS`` for each text independently. Empty texts get all zeros."""
    content, offsets = get_text_buffers(texts)
    byte_counts = np.array(
        [np.bincount(text, None, 256) for text in np.split(content, offsets[1:-1])]
    )
    byte_class_ratios = (
        byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = Words.split(texts)
    lines = Words.split(texts, b"\n\r")
    text_indices = lengths_to_segment_ids(words.counts)
    word_lengths = words.ends - words.starts
    word_keys = _encode_words(words)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(text_indices[: len(values)], values, len(texts))
        return sums / np.maximum(words.counts, 1)

    return np.column_stack(
        (
            byte_class_ratios,
            np.log1p(words.counts),
            np.log1p(words.counts / np.maximum(lines.counts, 1)),
            mean_per_word(word_lengths),
            mean_per_word((word_lengths == 2) | (word_lengths == 3)),
            mean_per_word(word_lengths > 20),
            mean_per_word(
                (word_keys[1:] == word_keys[:-1])
                & (text_indices[1:] == text_indices[:-1])
            ),
            _duplicate_ngram_ratio(_encode_words(lines), lines.counts, 1),
            *(
                _duplicate_ngram_ratio(word_keys, words.counts, length)
                for length in _NGRAM_SIZES
            ),
        )
    )


def _encode_words(words: Words) -> np.ndarray:
    return words.values.dictionary_encode().indices.to_numpy().astype(np.uint64)


def _duplicate_ngram_ratio(
    keys: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Return each text's fraction of n-grams of ``length`` keys that repeat an earlier n-gram."""
    text_indices = lengths_to_segment_ids(counts).view(np.uint64)
    n_ngrams = max(len(keys) - length + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(length):
        hashes = (hashes + keys[shift : shift + n_ngrams]) * _HASH_MULTIPLIER
    # Pack the text index into the high bits so one sort makes each text's duplicates adjacent.
    index_bits = np.uint64(len(counts).bit_length())
    sort_keys = text_indices[:n_ngrams] << 64 - index_bits | hashes >> index_bits
    sort_keys = np.sort(
        sort_keys[text_indices[:n_ngrams] == text_indices[length - 1 :]]
    )
    duplicates = (
        sort_keys[1:][sort_keys[1:] == sort_keys[:-1]] >> 64 - index_bits
    ).view(np.int64)
    return np.bincount(duplicates, None, len(counts)) / np.maximum(
        counts - length + 1, 1
    )
