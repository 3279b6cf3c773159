"""SentencePiece encoding and decoding built on tokenizers and verified against sentencepiece.

If no piece spans two words, a text's ids are the concatenated ids of its words, each including its
leading spaces. Each worker then encodes and verifies a distinct word once, in multithreaded batches.
"""

import os
import re
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from placetally.llm import arrays
from placetally.llm.piece_model import (
    CONTROL_BYTE,
    SPACE_MARKER,
    PieceModel,
    disable_normaliser,
)
from placetally.llm.tasks import Columns, with_computed_columns
from placetally.llm.vocabularies import read_vocabulary
from placetally.llm.words import (
    MEMO_BYTES,
    MEMO_SLICE_BYTES,
    WordCache,
    Words,
    to_strings,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
THREADS = 2
WORDS_PER_BATCH = 4_096
_UNDECODABLE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    df: DataFrame, model_path: str | Path | None = None, *, threads: int = THREADS
) -> DataFrame:
    """Encode ``text`` into token ``ids`` and add two validation columns.

    ``parity`` is true if the sentencepiece library produces the same normalised text and the same
    ids for every word. ``round_trip`` is true if the ids decode to exactly the input text, which
    fails if the text contains the marker ▁ or the model's normaliser changed it.

    Empty text yields no ids, null text yields three nulls, and long text is not truncated.
    Strings such as ``<s>`` are treated as plain text. Duplicate rows are kept. Other columns pass
    through unless an output column has the same name. A worker keeps its first ``threads`` setting.
    """
    codec = _broadcast_codec(df, model_path)

    def encode(texts: pa.Array) -> Columns:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        ids, parity = codec.value.encode(texts)
        round_trip = pc.equal(codec.value.decode(ids), texts.cast(pa.string()))
        return ids, parity, round_trip

    added_schema = "ids array<int>, parity boolean, round_trip boolean"
    return with_computed_columns(df, "text", encode, added_schema, MEMO_SLICE_BYTES)


def decode_pieces(df: DataFrame, model_path: str | Path | None = None) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one.

    Control ids produce no text, null or out-of-range ids decode to the model's unknown token,
    and each invalid UTF-8 byte becomes U+FFFD. A null list yields null text.
    """
    codec = _broadcast_codec(df, model_path)
    return with_computed_columns(
        df, "ids", lambda ids: [codec.value.decode(ids)], "text string"
    )


class PieceCodec:
    """Encodes and decodes Arrow columns. Only the model bytes are serialised to the executors."""

    def __init__(self, model_bytes: bytes) -> None:
        self._content = model_bytes
        model = PieceModel.parse(model_bytes)
        self._normaliser = model.normaliser()
        self._prefix = " " if model.adds_prefix else ""
        self._splits_at_words = model.splits_at_words
        self._unknown_id = model.unknown_id
        # The second half of the lookup table holds each piece's form at the start of a text.
        surfaces = model.surfaces()
        drops_space = model.adds_prefix or model.trims_spaces
        initial_surfaces = [
            (
                surface[1:]
                if drops_space and piece.text.startswith(SPACE_MARKER)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array([surface != CONTROL_BYTE for surface in surfaces])

    def __reduce__(self) -> tuple:
        return PieceCodec, (self._content,)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.BooleanArray]:
        """Return each text's ids and whether they match the sentencepiece library's output."""
        raw_texts = to_strings(texts)
        normalised = [self._normalise(text) for text in raw_texts]
        text_matches = [
            self._original.normalize(text).replace(SPACE_MARKER, " ") == actual
            for text, actual in zip(raw_texts, normalised)
        ]
        words = self._split(pa.array(normalised, pa.string()))
        word_ids, differs = self._memo(words.vocabulary).flatten()
        ids, lengths = words.substitute(word_ids)
        mismatches = arrays.row_sums(
            differs.to_numpy(zero_copy_only=False)[words.codes], words.counts
        )
        offsets = pa.array(arrays.lengths_to_offsets(lengths), pa.int32())
        parity = pc.if_else(
            texts.is_null(), None, np.array(text_matches, bool) & (mismatches == 0)
        )
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null()), parity

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        vocab_size = len(self._is_visible)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, np.int32(self._unknown_id))
        offsets = arrays.lengths_to_offsets(arrays.list_lengths(id_lists))
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        surfaces = arrays.to_list_array(self._surfaces.take(ids), np.diff(offsets))
        text_bytes = pc.if_else(id_lists.is_null(), None, pc.binary_join(surfaces, b""))
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    raw and _decode_with_replacement(raw)
                    for raw in text_bytes.to_pylist()
                ],
                pa.string(),
            )

    def _normalise(self, text: str) -> str:
        for step in self._normaliser:
            text = step(text)
        return text and self._prefix + text.replace(SPACE_MARKER, " ")

    def _split(self, texts: pa.StringArray) -> Words:
        """Split each text before every run of spaces, if the model allows it."""
        text_bytes, lengths = arrays.from_bytes(texts, np.uint8)
        text_offsets = arrays.lengths_to_offsets(lengths)
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        if self._splits_at_words:
            is_space = text_bytes == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(text_bytes, np.diff(boundaries)).view(
            pa.string()
        )
        return Words.from_lists(
            arrays.to_list_array(
                words, np.diff(np.searchsorted(boundaries, text_offsets))
            )
        )

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _memo(self) -> WordCache:
        segmenter = PieceModel.parse(self._content).segmenter()
        original = SentencePieceProcessor(model_proto=disable_normaliser(self._content))
        max_bytes = MEMO_BYTES if self._splits_at_words else 0
        return WordCache(partial(_encode_and_verify, segmenter, original), max_bytes)


def _broadcast_codec(df: DataFrame, model_path: str | Path | None):
    codec = PieceCodec(read_vocabulary(model_path, DEFAULT_MODEL))
    return df.sparkSession.sparkContext.broadcast(codec)


def _encode_and_verify(
    segmenter: Tokenizer, original: SentencePieceProcessor, new_words: pa.Array
) -> pa.StructArray:
    results = []
    for start in range(0, max(len(new_words), 1), WORDS_PER_BATCH):
        words = to_strings(new_words[start : start + WORDS_PER_BATCH])
        actual = [
            encoding.ids
            for encoding in segmenter.encode_batch_fast(words, add_special_tokens=False)
        ]
        expected = original.encode(words, num_threads=1) if words else []
        ids = np.fromiter(chain.from_iterable(actual), np.int32)
        columns = {
            "ids": arrays.to_list_array(ids, np.fromiter(map(len, actual), np.int64)),
            "differs": np.array([a != b for a, b in zip(actual, expected)], bool),
        }
        results.append(pa.record_batch(columns).to_struct_array())
    return pa.concat_arrays(results)


def _decode_with_replacement(text_bytes: bytes) -> str:
    segments = (
        segment.decode(errors="surrogateescape")
        for segment in text_bytes.split(CONTROL_BYTE)
    )
    return _UNDECODABLE.sub("�", "".join(segments))
