"""Batch tokenization of full texts with a ``tokenizers`` file, several times faster than encoding them one by one."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from morrowcast.llm.ragged import RaggedArray, lengths_to_offsets

MAX_CACHE_BYTES = 96 << 20

# A word starts with a byte that cannot begin a special token or whitespace (four lead bytes cover U+0085 to U+3000).
_SPECIAL_TOKEN_START_CHARS = "<["
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[*_SPECIAL_TOKEN_START_CHARS.encode(), 0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PUNCTUATION = "!\"#$%&'()*+,-.:;=?@"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())

# Covers every kind of boundary at which ``_split_into_chunks`` splits.
_PROBE_TEXT = "It's 12 345,  a b.c d,e.\nNew\nline \n\n\tend!? été ... 'll  x.\n\n(y)\r\n7 \u0301z a"
_PROBE_TEXT += "é".join(_PUNCTUATION)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks of roughly one word, and return them with the index of each text's first chunk.

    Splits occur before the space or newline that precedes a word, and between a Latin letter and punctuation.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    data = text_bytes.values
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[space_indices] = _IS_WORD_START[data[1:][space_indices]]
    # Trailing whitespace never precedes a word, regardless of how the next text starts.
    is_boundary[text_bytes.offsets - 1] = False
    symbol_indices = np.flatnonzero((data[2:] > ord(" ")) & (data[2:] < ord("A"))) + 2
    prev_bytes = data[symbol_indices - 1]
    # All code points from U+00C0 to U+00FF are letters, except the multiplication and division signs.
    is_accented = (
        (data[symbol_indices - 2] == 0xC3) & (prev_bytes != 0x97) & (prev_bytes != 0xB7)
    )
    is_boundary[symbol_indices] = _IS_PUNCTUATION[data[symbol_indices]] & (
        _IS_LETTER[prev_bytes] | is_accented
    )
    is_boundary[text_bytes.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return RaggedArray(data, offsets).to_binary().view(
        pa.large_string()
    ), offsets.searchsorted(text_bytes.offsets)


class _CachingEncoder:
    """Encodes each distinct chunk once and caches its token ids, up to ``MAX_CACHE_BYTES``.

    This is exact if the tokenizer starts a new word at every chunk boundary. Otherwise, it falls back to encoding full
    texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        probe_chunks = _split_into_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        delimiters = set(f" \n{_PUNCTUATION}")
        self._may_cut = (
            self._words(_PROBE_TEXT)
            == [word for chunk in probe_chunks for word in self._words(chunk)]
            and all(
                token.content[0] in _SPECIAL_TOKEN_START_CHARS for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or delimiters & set(token.content)
                for token in added_tokens
            )
        )
        self._spellings = self._learn_spellings()
        self._forget()

    def _words(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _learn_spellings(self) -> list[str] | None:
        """Build a ``str.translate`` table that maps a leading space and each Latin letter to its pre-tokenized form.

        Returns None unless the tokenizer keeps a run of those letters in one word and maps each letter independently.
        """
        char_map = [chr(code) for code in range(256)]
        for letter in _LATIN_LETTERS:
            char_map[ord(letter)] = "".join(self._words(letter))
        char_map[ord(" ")] = "".join(self._words(" a")).removesuffix("a")
        probes = (_LATIN_LETTERS, _LATIN_LETTERS[::-1] * 3, f" {_LATIN_LETTERS}", " É")
        return (
            char_map
            if all(
                self._words(probe) == [probe.translate(char_map)] for probe in probes
            )
            else None
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array(
            [], pa.large_string()
        ), RaggedArray.of_rows([], np.int32)

    def _each(self, strings: pa.Array) -> RaggedArray:
        encode = self._tokenizer.encode_batch_fast
        batches = batched(strings.to_numpy(zero_copy_only=False), 256)
        ids = [
            encoding.ids
            for batch in batches
            for encoding in encode(list(batch), add_special_tokens=False)
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets([*map(len, ids)]),
        )

    def _plain_words(self, words: pa.Array) -> RaggedArray:
        """Encode runs of Latin letters directly with the model; the library's preprocessing costs more than encoding."""
        pre_tokenized = (
            "\0".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spellings)
            .split("\0")
        )
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, pre_tokenized):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, np.int32), np.array(offsets))

    def _remembered(self, chunks: pa.Array) -> RaggedArray:
        if (
            self._known.nbytes
            + self._known_ids.values.nbytes
            + self._known_ids.offsets.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget()
        # Hashing the few incoming chunks and probing with the many cached ones is cheaper than the reverse.
        chunk_indices = (
            pc.index_in(self._known, value_set=chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            chunks.take(misses), f"^ ?[{_LATIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & (self._spellings is not None)
        ids = self._each(chunks.take(misses[~is_plain]))
        if is_plain.any():
            ids = ids.extended(self._plain_words(chunks.take(misses[is_plain])))
        misses = np.concatenate([misses[~is_plain], misses[is_plain]])
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known, self._known_ids = pa.concat_arrays(
            [self._known, chunks.take(misses)]
        ), self._known_ids.extended(ids)
        return self._known_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._may_cut:
            return self._each(texts.fill_null(""))
        chunks, text_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        return (
            self._remembered(dict_encoded.dictionary)
            .take(dict_encoded.indices.to_numpy())
            .joined(text_offsets)
        )


@dataclass(frozen=True)
class TokenizerSpec:
    """A serializable tokenizer definition that is shipped to the executors, and the end-of-document token id.

    With ``plain_specials``, strings such as ``<|endoftext|>`` inside a text are encoded as ordinary text.
    """

    definition: str = field(repr=False, compare=False)
    end_id: int
    plain_specials: bool = False
    key: uuid.UUID = field(default_factory=uuid.uuid4, repr=False)

    @classmethod
    def load(
        cls,
        file: str,
        end_id: int,
        folder: str | None = None,
        plain_specials: bool = False,
    ) -> TokenizerSpec:
        """Load ``file`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file)
        return cls(path.read_text(encoding="utf-8"), end_id, plain_specials)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the 32-bit token ids of each full text, followed by ``end_id``. Null texts are treated as empty."""
        ids = _get_encoder(self).encode(texts)
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: TokenizerSpec) -> _CachingEncoder:
    """Return this worker's encoder, cached for reuse by later tasks of the same job."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = vocabulary.plain_specials
    return _CachingEncoder(tokenizer)
