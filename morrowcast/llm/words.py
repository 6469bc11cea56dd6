"""Tokenisation and 64-bit word hashing. Each distinct word of a batch is normalised and hashed only once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from morrowcast.llm.ragged import RaggedArray, lengths_to_offsets, run_indices


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts on ASCII whitespace and return the distinct words and each text as indices into them."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = RaggedArray(
        encoded.indices.to_numpy(), word_lists.offsets.to_numpy().astype(np.int64)
    )
    empty_string_code = pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, (
        codes
        if empty_string_code < 0
        else codes.keep(codes.values != empty_string_code)
    )


def split_tokens(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct lower-cased Unicode alphanumeric tokens and each text as indices into them."""
    words, word_codes = split_words(texts)
    words = pc.utf8_lower(words)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(words))
    cleaned_words = pc.replace_substring_regex(
        words.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
    )
    tokens, token_codes = split_words(
        pc.replace_with_mask(words, has_non_alnum, cleaned_words)
    )
    return tokens, token_codes.take(word_codes.values).joined(word_codes.offsets)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash the words of each text, keeping punctuation and lower-casing only A to Z."""
    words, codes = split_words(texts)
    return RaggedArray(hash_strings(pc.ascii_lower(words))[codes.values], codes.offsets)


def hash_tokens(texts: pa.Array) -> RaggedArray:
    """Hash the tokens of each text, ignoring case and punctuation."""
    tokens, codes = split_tokens(texts)
    return RaggedArray(hash_strings(tokens)[codes.values], codes.offsets)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each row's n-grams of ``width`` words, in order. Rows shorter than ``width`` produce no hashes."""
    n_windows = max(len(word_hashes.values) - width + 1, 0)
    hashes = word_hashes.values[:n_windows]
    for offset in range(1, width):
        hashes = (
            splitmix64_mix(hashes) + word_hashes.values[offset : offset + n_windows]
        )
    ngram_counts = np.maximum(word_hashes.lengths - width + 1, 0)
    return RaggedArray(
        hashes[run_indices(word_hashes.offsets[:-1], ngram_counts)],
        lengths_to_offsets(ngram_counts),
    )


def deduplicate_per_row(rows: RaggedArray) -> RaggedArray:
    """Return the distinct values of each row in ascending order."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.offsets)
    for row in sorted_rows:
        row.sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[sorted_rows.offsets] = True
    return sorted_rows.keep(is_first[:-1])
