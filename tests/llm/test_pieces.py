"""The rebuilt SentencePiece models against the sentencepiece library, on whole texts."""

import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from placetally.llm.piece_model import PieceKind, PieceModel
from placetally.llm.pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from placetally.llm.queries import piece_ids
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    query_duckdb,
    get_tokenizer_path,
)
from tests.support import sort_rows, collect_sorted_rows


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(byte_fallback):
    """Build a small serialized unigram model with the default whitespace trimming."""
    vocab = ["▁", "a", "b", "▁a", "ab", "▁ab", "bab", "<", ">", "s"]
    pieces = [
        ("<unk>", 0, PieceKind.UNKNOWN),
        ("<s>", 0, PieceKind.CONTROL),
        ("@@", 0, PieceKind.USER_DEFINED),
    ]
    pieces += [("x²", 0, PieceKind.USER_DEFINED)]
    pieces += [
        (text, -2 - (i + 2) ** 0.37, PieceKind.NORMAL) for i, text in enumerate(vocab)
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0, PieceKind.BYTE) for byte in range(256) if byte_fallback
    ]
    entries = (
        field(
            1, field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        )
        for text, score, kind in pieces
    )
    return b"".join(entries) + field(2, bytes([0x98, 0x02, byte_fallback]))


def character_map(rule_name):
    """Return the serialized proto for a built-in sentencepiece normaliser."""
    flags = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    return SentencePieceNormalizer(
        rule_name=rule_name, **flags
    ).serialized_model_proto()


MODELS = {
    "bpe": get_tokenizer_path(DEFAULT_MODEL).read_bytes(),
    "unigram": build_unigram_model(False),
    "unigram with bytes": build_unigram_model(True),
    "unigram with NFKC": build_unigram_model(True) + character_map("nmt_nfkc"),
    "unigram with case folding": build_unigram_model(True) + character_map("nfkc_cf"),
}
# Ligatures, full-width letters, accents, Hangul and kana: normalisation depends on adjacent characters.
COMBINING_CHARS = "ex²ﬁＡ\xa0\u0301\u0302\u0323\u1100\u1161\u11a8ｶﾞか\u3099"
TEXTS = (
    st.text()
    | st.text("ab ▁@\né")
    | st.text(COMBINING_CHARS)
    | st.sampled_from(EDGE_CASE_TEXTS)
)


@cache
def both(name):
    return PieceCodec(MODELS[name]), SentencePieceProcessor(model_proto=MODELS[name])


@pytest.mark.parametrize("name", MODELS)
@settings(max_examples=200)
@given(texts=st.lists(TEXTS, min_size=1))
def test_encoding_matches_sentencepiece(name, texts):
    codec, reference = both(name)
    ids, parity = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        None if text is None else reference.encode(text) for text in texts
    ]
    assert parity.to_pylist() == [None if text is None else True for text in texts]


def test_nfkc_composes_characters_and_preserves_accents():
    codec, reference = both("unigram with NFKC")
    texts = [
        "ﬁ\u0301",
        "Ａ\u0301",
        "\u1100\u1161\u11a8",
        "e\u0323\u0302",
        "ｶﾞ",
        "x² y²",
    ]
    ids, _ = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == ["fi\u0301", "Á", "각", "ệ", "ガ", "x² y2"]


def test_encoding_consecutive_spaces_matches_sentencepiece():
    codec, reference = both("bpe")
    texts = [
        f"{a}{' ' * n}{b}"
        for n in range(70)
        for a in ("", "x")
        for b in ("", "the", "7")
    ]
    assert codec.encode(pa.array(texts))[0].to_pylist() == reference.encode(texts)


@settings(max_examples=300)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1))
def test_decoding_arbitrary_ids_matches_sentencepiece(id_lists):
    codec, reference = both("bpe")
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        reference.decode(ids) if ids else "" for ids in id_lists
    ]


def test_invalid_ids_decode_as_unknown_token():
    id_lists = pa.array([[-1, None, 32_000], None], pa.list_(pa.int32()))
    assert both("bpe")[0].decode(id_lists).to_pylist() == [" ⁇ " * 3, None]


def test_parity_check_detects_mismatched_segmenter(monkeypatch):
    wrong_segmenter = PieceModel.parse(MODELS["unigram"]).segmenter()
    monkeypatch.setattr(PieceModel, "segmenter", lambda model: wrong_segmenter)
    _, parity = PieceCodec(MODELS["unigram with bytes"]).encode(
        pa.array(["ab ab", "ab é ab"])
    )
    assert parity.to_pylist() == [True, False]


@pytest.mark.parametrize("content", [b"", b"not a model", MODELS["bpe"][:1_000]])
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(content)


def test_edge_case_rows_round_trip(table):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(15), 100_000), "x" * 50_000]
    rows = [(n, text, "old") for n, text in enumerate(texts)] + [
        (None, "twice", None)
    ] * 2
    documents_df = table(rows, f"{DOCUMENTS_SCHEMA}, IDS string")
    decoded_df = decode_pieces(encode_pieces(documents_df).drop("text"))
    assert decoded_df.columns == ["doc_id", "ids", "parity", "round_trip", "text"]
    expected_flags = {text: None if text is None else True for _, text, _ in rows}
    expected = sort_rows(
        (n, expected_flags[text], expected_flags[text], text) for n, text, _ in rows
    )
    assert collect_sorted_rows(decoded_df.drop("ids")) == expected
    assert (
        collect_sorted_rows(decode_pieces(encode_pieces(documents_df.limit(0)))) == []
    )


def test_literal_whitespace_marker_fails_round_trip_check(table):
    encoded_df = encode_pieces(table([(1, "a▁b")], DOCUMENTS_SCHEMA))
    assert collect_sorted_rows(encoded_df.select("parity", "round_trip")) == [
        (True, False)
    ]


def test_sample_corpus_encoding_matches_sentencepiece(spark, sample_dir):
    rows = query_duckdb("SELECT doc_id, text FROM documents", sample_dir, "documents")
    expected = [
        (doc_id, both("bpe")[1].encode(text), True, True) for doc_id, text in rows
    ]
    assert collect_sorted_rows(piece_ids(spark, sample_dir)) == expected
