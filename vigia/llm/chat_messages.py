"""Parsing, validation and formatting of chat messages with tool calls and tool results.

An assistant calls tools with blocks of the form
`<tool_call>{"id": "a", "name": "search", "arguments": {...}}</tool_call>`. An argument
`{"$ref": "a"}` references the result of call `a`. A message of role `tool` has the form
`{"tool_call_id": "a", "content": ...}`.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from typing import Any, NamedTuple

from vigia.llm.json_values import (
    Schema,
    parsed,
    walk_json,
    get_reference_id,
    iter_schema_violations,
)

ROLES = ("system", "user", "assistant", "tool")
OPENING, CLOSING = "<tool_call>", "</tool_call>"


class ToolCall(NamedTuple):
    """A well-formed tool call. `needs` holds the ids of the calls whose results it depends on."""

    id: str
    name: str
    arguments: dict[str, Any]
    needs: frozenset[str]


class CallResultLink(NamedTuple):
    """The message positions of an id's first call and first result, and that result's text."""

    called_at: int
    answered_at: int | None
    answer: str | None

    @property
    def is_answered(self) -> bool:
        """Whether a result exists and comes after the call."""
        return self.answered_at is not None and self.answered_at > self.called_at


def extract_tool_calls(text: str) -> tuple[str, list[ToolCall]]:
    """Split an assistant message into content and tool calls. Malformed blocks stay as content."""
    leading_text, *blocks = text.split(OPENING)
    content_parts, calls = [leading_text], []
    for block in blocks:
        body, closing_tag, trailing_text = block.partition(CLOSING)
        call = _parse_tool_call(body) if closing_tag else None
        content_parts.append(trailing_text if call else OPENING + block)
        calls += [call] if call else []
    return "".join(content_parts).strip() if calls else text, calls


def parse_tool_result(text: str) -> dict[str, Any] | None:
    """Parse a tool message's `tool_call_id` and `content`, or return None if it is malformed."""
    record = _parse_json_object(text)
    if not isinstance(call_id := record.get("tool_call_id"), str):
        return None
    return {"role": "tool", "tool_call_id": call_id, "content": record.get("content")}


def mentions(role: str | None, text: str) -> set[tuple[str, str]]:
    """Return each call id in a message with its reference type: `calls`, `needs` or `answers`."""
    if role == "tool":
        return (
            {(result["tool_call_id"], "answers")}
            if (result := parse_tool_result(text))
            else set()
        )
    _, calls = extract_tool_calls(text)
    dependencies = {
        (dependency_id, "needs") for call in calls for dependency_id in call.needs
    }
    return {(call.id, "calls") for call in calls} | dependencies


def topological_sort(calls: Sequence[ToolCall]) -> tuple[list[int], list[int]]:
    """Return call indices in dependency order, and the indices of calls blocked by a cycle.

    Uses Kahn's algorithm, breaking ties by the lowest index.
    """
    first_index_by_id = {
        call.id: index for index, call in reversed(list(enumerate(calls)))
    }
    dependents = defaultdict(list)
    in_degree = [0] * len(calls)
    for index, call in enumerate(calls):
        for dependency_id in filter(first_index_by_id.__contains__, call.needs):
            dependents[first_index_by_id[dependency_id]].append(index)
            in_degree[index] += 1
    ordered = []
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    while ready:
        ordered.append(heapq.heappop(ready))
        for dependent in dependents[ordered[-1]]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    return ordered, [index for index, degree in enumerate(in_degree) if degree]


class Transcript:
    """Accumulates normalized messages in output order, along with their validation errors."""

    def __init__(
        self,
        tools: Mapping[str, Schema],
        links: Mapping[tuple[int, str], CallResultLink],
    ) -> None:
        """`links` maps each (message position, referenced call id) pair to that id's link."""
        self._tools, self._links = tools, links
        self.messages: list[dict[str, Any]] = []
        self.problems: list[str] = []
        self.calls = self.linked = 0

    def add(self, position: int, role: str | None, text: str | None) -> None:
        """Append a message. A linked result is skipped, as it is emitted along with its call."""
        if role not in ROLES:
            self.problems.append(f"unknown_role: message {position}")
        if text is None:
            self.problems.append(f"missing_text: message {position}")
        elif role == "assistant" and OPENING in text:
            return self._add_calls(position, text)
        elif role == "tool":
            return self._add_result(position, text)
        self.messages.append({"role": role, "content": text})

    def _add_result(self, position: int, text: str) -> None:
        if not (result := parse_tool_result(text)):
            self.problems.append(f"malformed_result: message {position}")
            self.messages.append({"role": "tool", "content": text})
            return
        link = self._links.get((position, result["tool_call_id"]))
        if link and link.answered_at != position:
            self.problems.append(f"duplicate_result: {result['tool_call_id']}")
        elif not link or not link.is_answered:
            self.problems.append(f"orphan_result: {result['tool_call_id']}")
        else:
            return
        self.messages.append(result)

    def _add_calls(self, position: int, text: str) -> None:
        content, calls = extract_tool_calls(text)
        if OPENING in content:
            self.problems.append(f"malformed_call: message {position}")
        ordered, blocked = topological_sort(calls)
        self.problems += [f"dependency_cycle: {calls[index].id}" for index in blocked]
        first_call_by_id = {call.id: call for call in reversed(calls)}
        message: dict[str, Any] = {"role": "assistant", "content": content}
        self.messages.append(message)
        self.calls += len(calls)
        for call in (calls[index] for index in ordered + blocked):
            record = {"id": call.id, "name": call.name, "arguments": call.arguments}
            message.setdefault("tool_calls", []).append(record)
            self.problems += self._faults(position, call)
            link = self._links[position, call.id]
            if link.called_at != position or first_call_by_id[call.id] is not call:
                self.problems.append(f"duplicate_call_id: {call.id}")
            elif not link.is_answered:
                self.problems.append(f"missing_result: {call.id}")
            else:
                self.messages.append(
                    parse_tool_result(link.answer) | {"name": call.name}
                )
                self.linked += 1

    def _faults(self, position: int, call: ToolCall) -> Iterator[str]:
        if call.name not in self._tools:
            yield f"unknown_tool: {call.id}"
        for violation in iter_schema_violations(
            call.arguments, self._tools.get(call.name, True)
        ):
            yield f"invalid_arguments: {call.id} {violation}"
        for dependency_id in sorted(call.needs):
            link = self._links.get((position, dependency_id))
            if not link or link.called_at > position:
                yield f"unknown_dependency: {call.id} needs {dependency_id}"


def _parse_json_object(text: str) -> dict[str, Any]:
    with suppress(ValueError):
        if isinstance(value := parsed(text), dict):
            return value
    return {}


def _parse_tool_call(body: str) -> ToolCall | None:
    record = _parse_json_object(body)
    call_id, name, arguments = (
        record.get("id"),
        record.get("name"),
        record.get("arguments", {}),
    )
    # Some services log the arguments as a JSON-encoded string.
    if isinstance(arguments, str):
        with suppress(ValueError):
            arguments = parsed(arguments)
    if not (
        isinstance(call_id, str)
        and isinstance(name, str)
        and isinstance(arguments, dict)
    ):
        return None
    dependency_ids = frozenset(
        get_reference_id(node) for _, node in walk_json(arguments)
    ) - {None}
    return ToolCall(call_id, name, arguments, dependency_ids)
