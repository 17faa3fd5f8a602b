"""Vectorized text metrics used by the quality rules.

Words are split on ASCII whitespace, and lines on `\\n`. Blank lines are not counted.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import Chunks, dictionary_encode_chunks, slice_by_text_bytes

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines equal to an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more",
    "n_lines": "lines",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words with capitals and no small letters",
    "n_exclaimed_words": "words that end in an exclamation mark",
    "n_top_word": "occurrences of the most frequent word",
    "n_garbled_words": "words with a control or replacement character",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_stuttered_words": "words equal to the word before",
}
WINDOW_WORDS = 5
BATCH_BYTES = 4 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def measure(texts: pa.Array) -> pa.Array:
    """Return a struct of all `MEASURES` for each text."""
    return pa.concat_arrays(
        [
            _compute_measures(texts[rows])
            for rows in slice_by_text_bytes(texts, BATCH_BYTES)
        ]
    )


def _compute_measures(texts: pa.Array) -> pa.StructArray:
    words = _drop_blank_chunks(pc.ascii_split_whitespace(texts))
    lines = _drop_blank_chunks(pc.split_pattern(texts, "\n"))

    def count_matches(chunks: Chunks, pattern: str) -> np.ndarray:
        return chunks.totals(pc.match_substring_regex(chunks.distinct, pattern))

    values = {
        "n_words": np.diff(words.offsets),
        "word_chars": words.totals(pc.utf8_length(words.distinct)),
        "n_symbols": words.totals(
            pc.count_substring_regex(words.distinct, "[#*$%&|<>]")
        ),
        "n_dup_lines": _aggregate_frequencies(lines, np.add, less=1),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": np.diff(lines.offsets),
        "n_letter_words": count_matches(words, r"\pL"),
        "n_capital_words": words.totals(pc.utf8_is_upper(words.distinct)),
        "n_exclaimed_words": words.totals(pc.ends_with(words.distinct, "!")),
        "n_top_word": _aggregate_frequencies(words, np.maximum),
        "n_garbled_words": count_matches(words, r"[\x00-\x1f\x7f-\x9f\x{fffd}]"),
        "n_bullet_lines": count_matches(lines, r"^\s*[-*•‣◦▪]\s"),
        "n_ellipsis_lines": count_matches(lines, r"(\.\.\.|…)\s*$"),
        "n_stuttered_words": _count_consecutive_duplicates(words),
    }
    return pa.StructArray.from_arrays(
        [values[name] for name in MEASURES], list(MEASURES)
    )


def _drop_blank_chunks(parts: pa.ListArray) -> Chunks:
    is_nonblank = pc.not_equal(pc.ascii_trim_whitespace(parts.values), "")
    prefix_counts = np.append(0, np.cumsum(is_nonblank.to_numpy(zero_copy_only=False)))
    return dictionary_encode_chunks(
        parts.values.filter(is_nonblank), prefix_counts[parts.offsets.to_numpy()]
    )


def _aggregate_frequencies(
    chunks: Chunks, agg_func: np.ufunc, less: int = 0
) -> np.ndarray:
    """Aggregate each text's distinct chunk frequencies, subtracting `less` from each first."""
    keys, frequencies = np.unique(
        chunks.owners() << 32 | chunks.codes, return_counts=True
    )
    aggregated = np.zeros(len(chunks.offsets) - 1, np.int64)
    agg_func.at(aggregated, keys >> 32, frequencies - less)
    return aggregated


def _count_consecutive_duplicates(chunks: Chunks) -> np.ndarray:
    row_ids = chunks.owners()
    is_duplicate = (np.diff(chunks.codes) == 0) & (np.diff(row_ids) == 0)
    return np.bincount(row_ids[1:][is_duplicate], minlength=len(chunks.offsets) - 1)


def _count_words_in_repeated_windows(words: Chunks) -> np.ndarray:
    """Count words in repeated n-grams exactly: prefilter by hash, then compare word by word."""
    row_ids = words.owners()
    num_windows = max(len(row_ids) - WINDOW_WORDS + 1, 0)
    keys = [
        row_ids[:num_windows],
        *(words.codes[i : i + num_windows] for i in range(WINDOW_WORDS)),
    ]
    hashes = np.zeros(num_windows, np.uint64)
    for key in keys:
        hashes = (hashes + key.astype(np.uint64)) * HASH_MULTIPLIER
    ordered = np.sort(hashes)
    is_duplicate_hash = pc.is_in(
        hashes, pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    )
    is_in_one_text = row_ids[:num_windows] == row_ids[WINDOW_WORDS - 1 :]
    candidates = np.flatnonzero(
        is_duplicate_hash.to_numpy(zero_copy_only=False) & is_in_one_text
    )

    candidates = candidates[np.lexsort([key[candidates] for key in keys])]
    left, right = candidates[:-1], candidates[1:]
    is_match = np.logical_and.reduce([key[left] == key[right] for key in keys])
    starts = np.append(left[is_match], right[is_match])
    is_covered = np.zeros(len(row_ids), bool)
    for i in range(WINDOW_WORDS):
        is_covered[starts + i] = True
    return np.bincount(row_ids[is_covered], minlength=len(words.offsets) - 1)
