"""Render conversations as canonical JSON, with each tool call validated and linked to its result."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    floor,
    inline,
    make_valid_utf8,
    min_by,
    struct,
    when,
)

from vigia.llm.batches import to_python_list
from vigia.llm.chat_messages import OPENING, CallResultLink, Transcript, mentions
from vigia.llm.json_values import Schema, to_canonical_json, check_schema
from vigia.operators.joins import equi_join, lookup_join
from vigia.operators.ordered import OrderedGroups
from vigia.sources.scratch import materialize

_CALL_KEYS = ["conv_id", "call_id"]
_MENTIONS_DDL = "array<struct<call_id: string, how: string>>"
_MENTION_ARROW_TYPE = pa.struct({"call_id": pa.string(), "how": pa.string()})
_TRANSCRIPT_DDL = (
    "n_messages long, n_calls long, n_linked long, valid boolean, problems array<string>, "
    "json string"
)
_TRANSCRIPT_ARROW_TYPE = pa.struct(
    dict.fromkeys(("n_messages", "n_calls", "n_linked"), pa.int64())
    | {"valid": pa.bool_(), "problems": pa.list_(pa.string()), "json": pa.string()}
)


def build_linked_transcripts(
    turns: DataFrame, tools: Mapping[str, Schema], *, part_turns: int = 1_000
) -> DataFrame:
    """Return one row per conversation and `part`, with counts, `problems`, `valid` and `json`.

    `turns` has `conv_id`, `turn`, `role` and `text` in the format described in `chat_messages`;
    other columns are ignored. `tools` maps each tool to the JSON Schema of its arguments. Within a
    conversation, the first call with a given id is joined to the first result with that id, if the
    result comes later. A message's calls are sorted in dependency order, and their results follow
    the message in that order.

    Invalid records, including null roles and texts, are kept in place and reported in `problems`.
    Identical rows are deduplicated. Ties on `turn` are broken by role and text, null turn numbers
    sort last, and rows with a null `conv_id` form one conversation. Conversations longer than
    `part_turns` turns are split into parts; linking and validation still span all parts.
    """
    for schema in tools.values():
        check_schema(schema)
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    messages = materialize(
        OrderedGroups.of(
            turns.select("conv_id", "turn", col("role").cast("string"), text), "conv_id"
        )
        .distinct()
        .with_position([asc_nulls_last("turn"), "role", "text"], "position")
        .rows(),
        "messages",
    )
    entries_df = messages.select(
        "conv_id", "position", struct("position", "role", "text").alias("message")
    ).unionByName(_resolve_message_links(messages), allowMissingColumns=True)
    parts_df = entries_df.groupBy(
        "conv_id", floor((col("position") - 1) / part_turns).alias("part")
    ).agg(
        collect_list("message").alias("messages"), collect_list("link").alias("links")
    )
    render = partial(_render_transcripts, dict(tools))
    render_udf = arrow_udf(
        lambda *arrays: pa.array(render(*arrays), _TRANSCRIPT_ARROW_TYPE),
        _TRANSCRIPT_DDL,
    )
    return parts_df.select(
        "conv_id", "part", render_udf("messages", "links").alias("rendered")
    ).select("conv_id", "part", "rendered.*")


def _resolve_message_links(messages: DataFrame) -> DataFrame:
    """Return one `link` per message and referenced call id, skipping ids that are never called."""
    role, mention_type = col("role"), col("how")
    uses_tools = (role == "tool") | (
        (role == "assistant") & col("text").contains(OPENING)
    )
    exploded_mentions = inline(
        arrow_udf(_extract_mentions, _MENTIONS_DDL)("role", "text")
    )
    mentions_df = materialize(
        messages.filter(uses_tools).select(
            "conv_id",
            "position",
            exploded_mentions,
            when(role == "tool", col("text")).alias("text"),
        ),
        "mentions",
    )
    calls_df = (
        mentions_df.filter(mention_type == "calls")
        .groupBy(*_CALL_KEYS)
        .agg(F.min("position").alias("called_at"))
    )
    results_df = (
        mentions_df.filter(mention_type == "answers")
        .groupBy(*_CALL_KEYS)
        .agg(
            F.min("position").alias("answered_at"),
            min_by("text", "position").alias("answer"),
        )
    )
    # Both sides are unique on the join key, so there is no skew. Use the narrow one as the build side.
    links = equi_join(
        calls_df.hint("shuffle_hash"), results_df, _CALL_KEYS, "left", match_nulls=True
    )
    call_refs_df = mentions_df.select(*_CALL_KEYS, "position").distinct()
    answer = when(col("position") == col("called_at"), col("answer")).alias("answer")
    link = struct("position", "call_id", "called_at", "answered_at", answer)
    return lookup_join(
        call_refs_df,
        links,
        _CALL_KEYS,
        "inner",
        match_nulls=True,
        keys_like=mentions_df,
    ).select("conv_id", "position", link.alias("link"))


def _extract_mentions(roles: pa.Array, texts: pa.Array) -> pa.Array:
    mentions_per_message = map(mentions, to_python_list(roles), to_python_list(texts))
    return pa.array(
        list(map(sorted, mentions_per_message)), pa.list_(_MENTION_ARROW_TYPE)
    )


def _render_transcripts(
    tools: Mapping[str, Schema], messages: pa.Array, links: pa.Array
) -> Iterator[tuple]:
    for part_messages, part_links in zip(messages, links, strict=True):
        links_by_mention = {
            (link.pop("position"), link.pop("call_id")): CallResultLink(**link)
            for link in part_links.as_py()
        }
        transcript = Transcript(tools, links_by_mention)
        for message in sorted(
            part_messages.as_py(), key=lambda message: message["position"]
        ):
            transcript.add(**message)
        counts = len(transcript.messages), transcript.calls, transcript.linked
        transcript_json = to_canonical_json({"messages": transcript.messages})
        yield *counts, not transcript.problems, transcript.problems, transcript_json
