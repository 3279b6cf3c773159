"""Tokenize chat transcripts into token ids with a loss mask.

Each text is encoded separately and special token ids are inserted around it, so no token spans a
turn boundary and no text can produce a special token id. Control strings within a text are also
escaped, which keeps the decoded transcript unambiguous:

    <s>[SYS]Be brief.[/SYS][INST]What is [\\INST]?[/INST][ASST]A marker.</s>
"""

import base64
import hashlib
import re
from collections.abc import Iterable
from functools import cached_property
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from placetally.llm import arrays
from placetally.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
)
from placetally.llm.vocabularies import read_vocabulary
from placetally.llm.words import to_strings
from placetally.operators.joins import lookup_join
from placetally.operators.ranking import number_rows
from placetally.sources.folders import materialize

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex that byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TURNS_PER_ROW = 1_024

# Control tokens in id order. Their ids start after the last vocabulary id.
CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[SYS]",
    "[/SYS]",
    "[INST]",
    "[/INST]",
    "[ASST]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
)
BEGIN, END_OF_NAME = "<s>", "[TEXT]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}
# Any other role is encoded by name: [ROLE]tool[TEXT]...[/ROLE]
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[/ROLE]")
LOSS_ROLE = "assistant"

# Matches the position after the first character of a control string, even if already escaped.
_CONTROL_TOKEN_LOOKAROUND = "|".join(
    rf"(?<={re.escape(token[0])})(?=\\*{re.escape(token[1:])})"
    for token in CONTROL_TOKENS
)
_CONTROL_FIRST_CHARS = re.escape("".join({token[0] for token in CONTROL_TOKENS}))
_ESCAPE_PATTERN = re.compile(
    rf"([{_CONTROL_FIRST_CHARS}])(?:{_CONTROL_TOKEN_LOOKAROUND})"
)
_UNESCAPE_PATTERN = re.compile(rf"{_ESCAPE_PATTERN.pattern}\\")
# The tokenizer's regex engine overflows on very long runs, so these are split into segments.
_MAX_RUN_CHARS = 20_000
_LONG_RUN_PATTERN = re.compile(rf"(\s{{{_MAX_RUN_CHARS}}}|\S{{{_MAX_RUN_CHARS}}})")
_KEY_SCHEMA = "conv_id bigint, turns_before bigint, is_whole boolean"
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def escape(text: str) -> str:
    """Insert a backslash into every control string, including those already escaped."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def format_chats(
    turns: DataFrame,
    ranks_path: str | Path | None = None,
    *,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Return the token ``ids``, ``loss_mask`` and decoded ``formatted`` text per ``conv_id``.

    The mask covers the assistant's text and its closing token. A conversation with more than
    ``turns_per_row`` turns is not collected into one row: it is split into several rows, sequenced
    by ``turns_before``, with ``is_whole`` set to false.

    Turns are ordered by ``turn`` with nulls last, then by ``role`` and ``text``; duplicates are
    kept. A null text or role is treated as empty, and rows with a null id form one conversation.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    template = _broadcast_template(turns, ranks_path)

    def assemble_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.columns[:3], *template.value.assemble(batch["turns"])

    schema = (
        f"{_KEY_SCHEMA}, ids array<int>, loss_mask array<boolean>, formatted string"
    )
    return map_slices(
        _group_turns(turns, turns_per_row), "size", assemble_batch, schema
    )


def digest_chats(chats: DataFrame, ranks_path: str | Path | None = None) -> DataFrame:
    """Decode chats from their ids and masks, and return counts and checksums per conversation.

    ``turns_sha256`` hashes the role and text of all ``n_turns``, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` describe the unescaped text selected by the mask. Partial
    SHA-256 hashes cannot be merged, so a split conversation streams through one task in batches.
    """
    template = _broadcast_template(chats, ranks_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(batch["ids"], batch["loss_mask"])
        decoded = [
            template.value.read(np.asarray(ids.values), np.asarray(mask.values))
            for ids, mask in rows
        ]
        return *batch.columns[:3], *map(list, zip(*decoded))

    schema = f"{_KEY_SCHEMA}, n_turns bigint, formatted_chars bigint, turns string, loss string"
    chunks = map_slices(
        chats.drop("formatted"), "ids", decode_batch, schema
    ).withColumns(
        {"loss_chars": length("loss")}
        | {
            name: when(col("is_whole"), sha2(name, 256)).otherwise(col(name))
            for name in ("turns", "loss")
        }
    )
    sorted_chunks = chunks.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turns_before"
    )
    return map_partitions(
        sorted_chunks, _digest_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    )


class ChatTemplate:
    """Encodes batches of turns to ids and decodes them. Only the rank file is sent to executors."""

    def __init__(self, rank_file: bytes) -> None:
        self._rank_file = rank_file

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self._rank_file.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        special_tokens = {
            token: i for i, token in enumerate(CONTROL_TOKENS, max(ranks.values()) + 1)
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def reserved(self) -> dict[str, int]:
        return {
            token: self.encoding.encode_single_token(token) for token in CONTROL_TOKENS
        }

    def assemble(self, conversations: pa.ListArray) -> Columns:
        """Return the token ids, loss mask and formatted text for each list of turns."""
        turns = conversations.flatten()
        roles, texts = (to_strings(turns.field(name)) for name in ("role", "text"))
        segments = []
        for position, role, text in zip(
            turns.field("position").to_pylist(), roles, texts
        ):
            start_id, end_id = (
                self.reserved[marker]
                for marker in ROLE_MARKERS.get(role, CUSTOM_ROLE_MARKERS)
            )
            header = [start_id] if position else [self.reserved[BEGIN], start_id]
            if role not in ROLE_MARKERS:
                header += [*self._encode(role), self.reserved[END_OF_NAME]]
            segments += [header, self._encode(text), [end_id]]
        ids = np.fromiter(chain.from_iterable(segments), np.int32)
        segment_ends = np.cumsum([len(segment) for segment in segments]).reshape(-1, 3)

        # The mask spans from the end of an assistant turn's header through its closing token.
        is_loss_turn = np.array([role == LOSS_ROLE for role in roles])
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        (
            mask_deltas[segment_ends[is_loss_turn, 0]],
            mask_deltas[segment_ends[is_loss_turn, 2]],
        ) = (1, -1)
        mask = np.cumsum(mask_deltas[:-1]) > 0

        row_ends = segment_ends[np.cumsum(arrays.list_lengths(conversations)) - 1, 2]
        lengths = np.diff(row_ends, prepend=0)
        formatted = [self._decode(row) for row in np.split(ids, row_ends[:-1])]
        return (
            arrays.to_list_array(ids, lengths),
            arrays.to_list_array(mask, lengths),
            formatted,
        )

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[int, int, str, str]:
        """Return the turn count, character count, newline-delimited turns and loss text."""
        role_by_start_token = {
            start_token: role for role, (start_token, _) in ROLE_MARKERS.items()
        }
        first_control_id = self.reserved[CONTROL_TOKENS[0]]
        control_positions = np.flatnonzero(ids >= first_control_id)
        lines, loss_texts, n_chars = [], [], 0
        for start, end in zip(control_positions, [*control_positions[1:], len(ids)]):
            token = CONTROL_TOKENS[ids[start] - first_control_id]
            segment = slice(start + 1, end)
            text = self._decode(ids[segment])
            n_chars += len(token) + len(text)
            loss_texts.append(unescape(self._decode(ids[segment][mask[segment]])))
            if token in role_by_start_token:
                lines += [role_by_start_token[token], unescape(text)]
            elif token in (CUSTOM_ROLE_MARKERS[0], END_OF_NAME):
                lines.append(unescape(text))
        return len(lines) // 2, n_chars, "\n".join([*lines, ""]), "".join(loss_texts)

    def _encode(self, text: str) -> list[int]:
        text = escape(text)
        segments = (
            _LONG_RUN_PATTERN.split(text) if len(text) > _MAX_RUN_CHARS else [text]
        )
        return list(chain.from_iterable(map(self.encoding.encode_ordinary, segments)))

    def _decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())


def _broadcast_template(df: DataFrame, ranks_path: str | Path | None) -> Broadcast:
    template = ChatTemplate(read_vocabulary(ranks_path, DEFAULT_RANKS))
    return df.sparkSession.sparkContext.broadcast(template)


def _group_turns(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Group each conversation into lists of at most ``turns_per_row`` consecutive ``turns``."""
    keyed_turns = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("chat"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )

    def group_into_chunks(df: DataFrame, is_whole: bool) -> DataFrame:
        chunks = df.groupBy("chat", floor(col("position") / turns_per_row)).agg(
            F.min("position").alias("turns_before"),
            lit(is_whole).alias("is_whole"),
            sort_array(collect_list(struct("position", "role", "text"))).alias("turns"),
            F.sum(octet_length("text") + 1).alias("size"),
        )
        return chunks.select(
            "chat.conv_id", "turns_before", "is_whole", "turns", "size"
        )

    long_chats = materialize(
        keyed_turns.groupBy("chat").count().where(col("count") > turns_per_row)
    )
    short_chat_turns = lookup_join(keyed_turns, long_chats, ["chat"], "left_anti")
    long_chat_turns = lookup_join(keyed_turns, long_chats, ["chat"], "left_semi")
    position = row_number().over(Window.partitionBy("chat").orderBy(*_turn_order())) - 1
    whole_chats = group_into_chunks(
        short_chat_turns.withColumn("position", position.cast("bigint")), True
    )
    return (
        whole_chats
        if long_chats.isEmpty()
        else whole_chats.union(
            group_into_chunks(_with_turn_positions(long_chat_turns), False)
        )
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` using a distributed sort, with a tiebreaker for duplicates."""
    with_tiebreaker = materialize(
        turns.withColumn("copy", monotonically_increasing_id())
    )
    numbered = number_rows(with_tiebreaker, ["chat", *_turn_order(), "copy"], "number")
    chat_offsets = materialize(
        numbered.groupBy("chat").agg(F.min("number").alias("first"))
    )
    position = col("number") - col("first")
    return lookup_join(numbered, chat_offsets, ["chat"]).withColumn(
        "position", position
    )


def _turn_order() -> list[Column]:
    return [asc_nulls_last(name) for name in ("turn", "role", "text")]


def _digest_conversations(batches: Batches) -> Batches:
    chunks = (
        row for batch in slice_batches(batches, "turns") for row in batch.to_pylist()
    )
    digests = (
        _digest_conversation(rows) for _, rows in groupby(chunks, itemgetter("conv_id"))
    )
    while digest_batch := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)


def _digest_conversation(chunks: Iterable[dict]) -> dict:
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    for chunk in chunks:
        for name in totals:
            totals[name] += chunk[name]
        for name, hasher in hashers.items():
            hasher.update(chunk[name].encode())
    digests = {
        f"{name}_sha256": chunk[name] if chunk["is_whole"] else hasher.hexdigest()
        for name, hasher in hashers.items()
    }
    return {"conv_id": chunk["conv_id"], **totals, **digests}
