"""The precompiled character map of a SentencePiece model, applied by longest match.

The tokenizers library reads the same bytes, but applies them a grapheme at a time. That drops the
accent after a ligature and leaves Hangul, kana and Vietnamese uncomposed, which changes the ids.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

# The map is a double-array trie. These constants define the bit layout of its 32-bit units.
_LABEL, _VALUE = 0x800000FF, 0x7FFFFFFF
_HAS_LEAF = 1 << 8
_LONG_OFFSET = 1 << 9
_OFFSET_SHIFT = 10


class CharacterMap:
    """Replaces the longest matching key at each position, preserving ``protected`` strings."""

    def __init__(self, content: bytes, protected: Iterable[str] = ()) -> None:
        self._use(dict(_iter_trie_entries(content)))
        self._use(
            self._replacements
            | {text: text for text in protected if self(text) != text}
        )

    def __call__(self, text: str) -> str:
        parts = self._clusters.split(text)
        parts[::2] = [part.translate(self._singles) for part in parts[::2]]
        parts[1::2] = ["".join(self._longest_matches(part)) for part in parts[1::2]]
        return "".join(parts)

    def _use(self, replacements: dict[str, str]) -> None:
        self._replacements = replacements
        self._longest = max(map(len, replacements), default=1)
        self._singles = {
            ord(key): value for key, value in replacements.items() if len(key) == 1
        }
        # Multi-character keys can only match where continuation characters follow a character.
        continuations = re.escape(
            "".join({char for key in replacements for char in key[1:]})
        )
        self._clusters = re.compile(
            f"(.[{continuations}]+)" if continuations else "(?!)", re.DOTALL
        )

    def _longest_matches(self, cluster: str) -> Iterator[str]:
        pos = 0
        while pos < len(cluster):
            key = cluster[pos : pos + self._longest]
            while len(key) > 1 and key not in self._replacements:
                key = key[:-1]
            yield self._replacements.get(key, key)
            pos += len(key)


def _iter_trie_entries(content: bytes) -> Iterator[tuple[str, str]]:
    """Yield (key, replacement) pairs. The byte layout is trie size, trie, then replacements."""
    trie_size = int.from_bytes(content[:4], "little")
    units = np.frombuffer(content, "<u4", trie_size // 4, 4)
    replacements = content[4 + trie_size :]
    labels = np.arange(1, 256)

    def decode_offset(unit: int) -> int:
        return unit >> _OFFSET_SHIFT << (8 if unit & _LONG_OFFSET else 0)

    @cache
    def get_children(node: int) -> list[tuple[int, int]]:
        child_labels = labels[units[node ^ labels] & _LABEL == labels]
        return list(zip(child_labels.tolist(), units[node ^ child_labels].tolist()))

    stack = [(b"", decode_offset(int(units[0])))]
    while stack:
        prefix, node = stack.pop()
        for label, unit in get_children(node):
            key = prefix + bytes([label])
            child = node ^ label ^ decode_offset(unit)
            stack.append((key, child))
            if unit & _HAS_LEAF:
                start = int(units[child]) & _VALUE
                yield key.decode(), replacements[
                    start : replacements.index(0, start)
                ].decode()
