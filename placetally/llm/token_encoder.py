"""Encoding of text columns into token ids using a ``tokenizers`` definition.

A vocabulary with an end-of-word suffix discards whitespace, so a word's ids do not depend on its
position. In that case each distinct word is encoded only once.
"""

import json
import string
from collections.abc import Callable
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from placetally.llm import arrays
from placetally.llm.words import MEMO_BYTES, WordCache, Words, to_strings

# Latin, Greek and Cyrillic letters, none of which is a combining character.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
PUNCTUATION = string.punctuation.replace("'", "")
WORD_BATCH_SIZE = 10_000


class TokenEncoder:
    """Encodes text columns. Only the definition is serialised; executors build the rest lazily."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._marks_word_ends = bool(
            json.loads(definition)["model"].get("end_of_word_suffix")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text."""
        if self._marks_word_ends:
            words = Words.split(texts)
            return words.substitute(self._word_encoder(words.vocabulary))
        return _flatten(
            [_encode_text(self._tokenizer, text) for text in to_strings(texts)]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_encoder(self) -> "_WordEncoder":
        return _WordEncoder(self._tokenizer)


class _WordEncoder:
    """Encodes single words, with a fast path that sends plain words directly to the model.

    Normalising and pre-tokenizing a word costs twice as much as its BPE merges. A plain word
    (letters plus optional trailing punctuation) can use a lookup table instead, if a check on the
    whole alphabet shows that the tokenizer normalises such words character by character. Letters
    and punctuation are cached separately, so each part is merged once regardless of case or context.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        letters = "".join(
            letter for letter in LETTERS if len(self._split(f"a{letter}a")) == 1
        )
        char_map = {
            ord(char): "".join(self._split(char)) for char in letters + PUNCTUATION
        }
        self._spelling = pa.array(
            [char_map.get(i, "") for i in range(max(char_map) + 1)]
        )
        escaped_punctuation = "".join(f"\\{char}" for char in PUNCTUATION)
        self._plain = f"^[a{letters}]*[{escaped_punctuation}]*$"
        translated = [part.translate(char_map) for part in (letters, PUNCTUATION)]
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._trusts_table = self._split(letters + PUNCTUATION) == translated
        self._trusts_table &= not self._is_plain(
            pa.array(added_tokens, pa.string())
        ).any()

        tokenize = tokenizer.model.tokenize

        def encode_part(part: str) -> list[int]:
            return [token.id for token in tokenize(part)]

        self._parts = WordCache(
            partial(_encode_in_batches, encode_part), MEMO_BYTES * 3 // 4
        )
        self._others = WordCache(
            partial(_encode_in_batches, partial(_encode_text, tokenizer)),
            MEMO_BYTES // 4,
        )

    def __call__(self, words: pa.Array) -> pa.ListArray:
        is_plain = self._is_plain(words) & self._trusts_table
        encoded = [
            self._encode_plain(words.filter(is_plain)),
            self._others(words.filter(~is_plain)),
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(encoded[0]) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(words, self._plain).to_numpy(
            zero_copy_only=False
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        text = str(arrays.from_bytes(words, np.uint8)[0], "utf-8")
        normalised_chars = self._spelling.take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
        )
        normalised_bytes, char_sizes = arrays.from_bytes(normalised_chars, np.uint8)
        # Split every word into two parts, letters and punctuation, one of which may be empty.
        boundaries = np.repeat(
            arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy()), 2
        )[:-1]
        boundaries[1::2] += pc.utf8_length(
            pc.ascii_rtrim(words, PUNCTUATION)
        ).to_numpy()
        lengths = np.diff(arrays.lengths_to_offsets(char_sizes)[boundaries])
        parts = arrays.to_binary_array(
            normalised_bytes, lengths[lengths > 0]
        ).dictionary_encode()
        ids = self._parts(parts.dictionary).take(parts.indices)
        lengths[lengths > 0] = arrays.list_lengths(ids)
        return arrays.to_list_array(ids.flatten(), lengths[::2] + lengths[1::2])

    def _split(self, text: str) -> list[str]:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normaliser.normalize_str(text) if normaliser else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


def _encode_in_batches(
    encode: Callable[[str], list[int]], words: pa.Array
) -> pa.ListArray:
    starts = range(0, max(len(words), 1), WORD_BATCH_SIZE)
    batches = (to_strings(words[start : start + WORD_BATCH_SIZE]) for start in starts)
    encoded = (_flatten(list(map(encode, batch))) for batch in batches)
    return pa.concat_arrays([arrays.to_list_array(*result) for result in encoded])


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    # A single-item batch keeps the task on one core and skips expensive offset tracking.
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _flatten(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
        map(len, ids), np.int64
    )
