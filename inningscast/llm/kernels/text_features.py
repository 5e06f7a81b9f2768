"""Language-agnostic, document-level features for text quality classification."""

from __future__ import annotations

import string

import numpy as np

from inningscast.llm.kernels.arrays import find_run_starts
from inningscast.llm.kernels.words import TokenizedTexts

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PROSE_PUNCTUATION.encode(),
    "symbol_share": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "white_space_share": string.whitespace.encode(),
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "bytes_per_word",
    "words_per_line",
    "short_word_share",
    "long_word_share",
    "symbol_word_share",
    "sentence_end_share",
    "stutter_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)
_SHORT_WORD, _LONG_WORD, _PHRASE_WORDS = 3, 15, 4


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. All features are 0 for an empty text."""
    words = TokenizedTexts(texts)
    row_ids = np.arange(len(texts))
    byte_values = np.frombuffer(words.data, np.uint8)
    byte_counts = np.stack(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    byte_freqs = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)

    text_ids = row_ids.repeat(words.counts)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    ngram_text_ids, _, ngram_hashes = words.windows(hashes, _PHRASE_WORDS)
    after_newlines = np.searchsorted(
        words.starts, np.flatnonzero(byte_values == ord("\n"))
    )
    line_starts = np.setdiff1d(np.r_[0, after_newlines], [len(hashes)])
    line_hashes = np.add.reduceat(hashes, line_starts)
    line_counts = np.bincount(text_ids[line_starts], minlength=len(texts))
    is_consecutive_repeat = np.ones(len(hashes), bool)
    is_consecutive_repeat[find_run_starts(hashes, text_ids)] = False
    repeated_word_ratio, top_word_ratio = _repetition_ratios(
        text_ids, hashes, len(texts)
    )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / np.maximum(words.counts, 1)

    features = {
        **{
            name: byte_freqs[:, list(charset)].sum(axis=1)
            for name, charset in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_counts, byte_freqs, 1))
        ).sum(axis=1),
        "words": words.counts,
        "bytes_per_word": mean_over_words(lengths),
        "words_per_line": words.counts / np.maximum(line_counts, 1),
        "short_word_share": mean_over_words(lengths <= _SHORT_WORD),
        "long_word_share": mean_over_words(lengths >= _LONG_WORD),
        "symbol_word_share": mean_over_words(
            _in_charset(byte_values[words.starts], string.punctuation)
        ),
        "sentence_end_share": mean_over_words(
            _in_charset(byte_values[words.ends - 1], ".?!")
        ),
        "stutter_share": mean_over_words(is_consecutive_repeat),
        "repeated_word_share": repeated_word_ratio,
        "top_word_share": top_word_ratio,
        "repeated_phrase_share": _repetition_ratios(
            ngram_text_ids, ngram_hashes, len(texts)
        )[0],
        "repeated_line_share": _repetition_ratios(
            text_ids[line_starts], line_hashes, len(texts)
        )[0],
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def _in_charset(byte_values: np.ndarray, charset: str) -> np.ndarray:
    return np.isin(np.arange(256), list(charset.encode()))[byte_values]


def _repetition_ratios(
    text_ids: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, ...]:
    """Return each text's duplicate item ratio and the relative frequency of its top item."""
    id_bits = np.uint64(num_texts.bit_length())
    keys = np.sort(
        text_ids.astype(np.uint64) << (np.uint64(64) - id_bits) | hashes >> id_bits
    )
    run_starts = find_run_starts(keys)
    item_counts = np.bincount(text_ids, minlength=num_texts)
    top_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(
        top_counts, text_ids[run_starts], np.diff(run_starts, append=len(keys))
    )
    duplicate_counts = item_counts - np.bincount(
        text_ids[run_starts], minlength=num_texts
    )
    return duplicate_counts / np.maximum(item_counts, 1), top_counts / np.maximum(
        item_counts, 1
    )
