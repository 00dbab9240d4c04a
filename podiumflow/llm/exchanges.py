"""Format messages and their tool call results as canonical JSON for model training."""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from podiumflow.llm.tool_arguments import (
    Schema,
    canonical,
    parse_strict_json,
    iter_schema_violations,
)

# (message index within the part, call index within the message)
CallPosition = tuple[int, int]
_EARLIER_PART_POSITION = (-1, 0)


class Message(NamedTuple):
    """A chat log row, plus any of its call ids that an earlier message already issued."""

    text: str
    role: str | None = None
    tool_calls: Sequence[Mapping[str, Any]] = ()
    tool_call_id: str | None = None
    issued_before: Sequence[str] = ()

    @classmethod
    def from_json(cls, content: str, issued_before: Sequence[str] | None) -> Message:
        """Parse a message from a JSON object with null fields omitted."""
        return cls(**json.loads(content), issued_before=issued_before or ())


def topological_order(dependencies: Sequence[set[int]]) -> tuple[list[int], list[int]]:
    """Sort nodes topologically with Kahn's algorithm, breaking ties by input order.

    Returns the sorted nodes and the remaining nodes that are blocked by a cycle.
    """
    dependents = defaultdict(list)
    in_degree = [len(deps) for deps in dependencies]
    for node, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(node)
    ready = [node for node, count in enumerate(in_degree) if not count]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order, [node for node, count in enumerate(in_degree) if count]


def format_part(
    messages: Sequence[Message], tools: Mapping[str, Schema]
) -> dict[str, Any]:
    """Format ordered messages as `json`, with `n_exchanges`, `n_calls`, `issues` and `valid`."""
    call_positions, result_indices = _index_calls_and_results(messages)
    results = {
        call_id: messages[message_idx].text
        for call_id, message_idx in result_indices.items()
    }
    matched_indices = set(result_indices.values())
    formatted, issues = [], set()
    for message_idx, message in enumerate(messages):
        if message_idx not in matched_indices:
            exchange, exchange_issues = _format_exchange(
                message, message_idx, call_positions, results, tools
            )
            formatted += exchange
            issues.update(exchange_issues)
    return {
        "n_exchanges": len(messages) - len(matched_indices),
        "n_calls": sum(len(message.tool_calls) for message in messages),
        "issues": sorted(issues),
        "valid": not issues,
        "json": canonical({"messages": formatted}),
    }


def _index_calls_and_results(
    messages: Sequence[Message],
) -> tuple[dict[str, CallPosition], dict[str, int]]:
    """Hash-join on call id, returning each id's first call position and first result index."""
    call_positions, result_indices = {}, {}
    for message_idx, message in enumerate(messages):
        for call_id in message.issued_before:
            call_positions.setdefault(call_id, _EARLIER_PART_POSITION)
        for call_idx, call in enumerate(message.tool_calls):
            if "id" in call:
                call_positions.setdefault(call["id"], (message_idx, call_idx))
    for message_idx, message in enumerate(messages):
        is_call_in_part = (
            call_positions.get(message.tool_call_id, _EARLIER_PART_POSITION)
            != _EARLIER_PART_POSITION
        )
        if is_call_in_part and message.role == "tool" and not message.tool_calls:
            result_indices.setdefault(message.tool_call_id, message_idx)
    return call_positions, result_indices


def _format_exchange(
    message: Message,
    message_idx: int,
    call_positions: Mapping[str, CallPosition],
    results: Mapping[str, str],
    tools: Mapping[str, Schema],
) -> tuple[list[dict[str, Any]], list[str]]:
    """Format a message with calls in dependency order, then their results; also return issues."""
    head = {"role": message.role, "content": message.text}
    issues = []
    if message.role == "tool":
        head["tool_call_id"] = message.tool_call_id
        issues.append("unlinked_result")
    elif message.role is None:
        issues.append("missing_role")
    if not message.tool_calls:
        return [head], issues

    dependencies = [
        list(map(call_positions.get, call.get("depends_on", ())))
        for call in message.tool_calls
    ]
    if any(
        pos is None or pos[0] > message_idx for deps in dependencies for pos in deps
    ):
        issues.append("unknown_dependency")
    order, blocked = topological_order(
        [
            {pos[1] for pos in deps if pos and pos[0] == message_idx}
            for deps in dependencies
        ]
    )
    if blocked:
        issues.append("dependency_cycle")

    formatted, head["tool_calls"] = [head], []
    for call_idx in (*order, *blocked):
        call, call_issues = _validate_call(message.tool_calls[call_idx], tools)
        head["tool_calls"].append(call)
        issues += call_issues
        if call_positions.get(call_id := call["id"]) != (message_idx, call_idx):
            issues.append("missing_call_id" if call_id is None else "repeated_call_id")
        elif call_id in results:
            formatted.append(
                {"role": "tool", "tool_call_id": call_id, "content": results[call_id]}
            )
        else:
            issues.append("unanswered_call")
    return formatted, issues


def _validate_call(
    call: Mapping, tools: Mapping[str, Schema]
) -> tuple[dict[str, Any], list[str]]:
    """Return the call with its arguments parsed where possible, and any validation issues."""
    name = call.get("name")
    raw_arguments = call.get("arguments")
    formatted = {"id": call.get("id"), "name": name, "arguments": raw_arguments}
    if call.get("depends_on"):
        formatted["depends_on"] = sorted(set(call["depends_on"]), key=canonical)
    issues = [] if name in tools else ["unknown_tool"]
    try:
        formatted["arguments"] = parse_strict_json(raw_arguments or "{}")
    except ValueError:
        return formatted, [*issues, "malformed_arguments"]
    violations = iter_schema_violations(formatted["arguments"], tools.get(name, True))
    return formatted, [
        *issues,
        *(f"invalid_arguments:{name}:{violation}" for violation in violations),
    ]
