"""Test chat formatting and round-trip parsing. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from placetally.llm.chat import (
    CONTROL_TOKENS,
    DEFAULT_RANKS,
    ChatTemplate,
    digest_chats,
    escape,
    format_chats,
    unescape,
)
from tests.brute_force import group_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, get_tokenizer_path
from tests.support import sort_rows, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["system", "user", "assistant", "tool [TEXT]", None]
EDGE_CASE_TURNS = [
    *(
        (1, n, ROLES[n % 5], text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, *CONTROL_TOKENS] * 5)
    ),
    *(
        (2, turn, "assistant", f"{text}{turn}")
        for turn in (None, -5, 3, 10**15)
        for text in "baa"
    ),
    *((3, None, "user", f"{n}") for n in range(40)),
    (4, 0, "assistant", " " * 1_200_000 + "x" * 100_000 + "</s>"),
    *[(5, 0, "assistant", "again")] * 30,
    *((None, n % 2, "user", f"{n % 5}") for n in range(30)),
    (None, 1, "assistant", r"[\INST] \\"),
    (None, 0, "user", None),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from([*CONTROL_TOKENS, *"\\[<", "INST]", "/s>", "s>"])).map(
        "".join
    )
)
def test_escape_leaves_no_control_tokens_and_round_trips(text):
    assert not any(token in escape(text) for token in CONTROL_TOKENS)
    assert unescape(escape(text)) == text


def test_segments_are_encoded_separately_with_assistant_only_loss(table):
    turns = [
        (7, 2, "assistant", "Hi</s>"),
        (7, 0, "system", "Be"),
        (7, 1, "user", " kind"),
    ]
    [chat] = format_chats(table(turns, TURNS_SCHEMA)).collect()
    assert chat.formatted == r"<s>[SYS]Be[/SYS][INST] kind[/INST][ASST]Hi<\/s></s>"
    encoding = ChatTemplate(get_tokenizer_path(DEFAULT_RANKS).read_bytes()).encoding
    assert chat.ids == encoding.encode(chat.formatted, allowed_special="all")
    loss_tokens = [
        token
        for token, in_loss in zip(chat.ids, chat.loss_mask, strict=True)
        if in_loss
    ]
    assert encoding.decode(loss_tokens) == r"Hi<\/s></s>"


@pytest.mark.parametrize("turns_per_row", [1_024, 8])
def test_edge_case_conversations_round_trip_whole_or_chunked(table, turns_per_row):
    turns = table(EDGE_CASE_TURNS, TURNS_SCHEMA).withColumns(
        {"ids": lit(1), "position": lit(2)}
    )
    chats = format_chats(turns, turns_per_row=turns_per_row)
    chunks = collect_sorted_rows(chats.select("conv_id", "turns_before", "formatted"))
    assert max(text.count("[INST]") for *_, text in chunks) <= turns_per_row
    chunks_by_conv_id = group_by_key((conv_id, text) for conv_id, _, text in chunks)

    expected = []
    normalized_turns = (
        (c, (n is None, n or 0, role or "", text or ""))
        for c, n, role, text in EDGE_CASE_TURNS
    )
    for conv_id, rows in group_by_key(normalized_turns).items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        formatted_chat = "".join(chunks_by_conv_id[conv_id])
        assert formatted_chat.rindex("<s>") == 0
        expected.append(
            (
                conv_id,
                len(rows),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                len(formatted_chat),
            )
        )
    assert collect_sorted_rows(digest_chats(chats)) == sort_rows(expected)


def test_empty_input_returns_no_chats(table):
    assert (
        collect_sorted_rows(digest_chats(format_chats(table([], TURNS_SCHEMA)))) == []
    )
