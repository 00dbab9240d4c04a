"""Strict JSON parsing, schema validation and canonical serialization of tool call arguments."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

# Reject deeper nesting so that results never depend on Python's recursion limit.
MAX_DEPTH = 64
_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# JSON Schema keywords that constrain a single value, mapped to (applicable type, validator).
_KEYWORD_VALIDATORS: dict[str, tuple[str | None, Callable[[Any, Any], object]]] = {
    "type": (None, lambda value, names: _has_type(value, names)),
    "enum": (
        None,
        lambda value, allowed: canonical(value) in map(_to_normalized_json, allowed),
    ),
    "const": (
        None,
        lambda value, allowed: canonical(value) == _to_normalized_json(allowed),
    ),
    "anyOf": (
        None,
        lambda value, schemas: any(
            not any(iter_schema_violations(value, s)) for s in schemas
        ),
    ),
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_SUBSCHEMA_KEYWORDS = ("properties", "additionalProperties", "items")
_ANNOTATION_KEYWORDS = (
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
)


def parse_strict_json(text: str) -> Any:
    """Parse JSON, converting integral floats such as 1.0 to integers.

    Raises ValueError for ambiguous or non-portable input: duplicate keys, NaN, numbers that
    overflow a double, unpaired surrogates or excessive nesting.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
    except RecursionError as error:
        raise ValueError("The JSON is nested too deeply.") from error
    if _exceeds_depth(value, MAX_DEPTH):
        raise ValueError("The JSON is nested too deeply.")
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialize to canonical JSON: sorted keys, no extra whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def require_supported_schema(schema: Schema) -> None:
    """Raise ValueError for schema keywords that `iter_schema_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - {
        *_KEYWORD_VALIDATORS,
        *_SUBSCHEMA_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }:
        raise ValueError(
            f"These schema keywords are not supported: {sorted(unsupported)}"
        )
    subschemas = [
        schema[name] for name in ("additionalProperties", "items") if name in schema
    ]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        require_supported_schema(subschema)


def iter_schema_violations(
    value: Any, schema: Schema, path: str = "$"
) -> Iterator[str]:
    """Yield `path:keyword` for each JSON Schema violation in a parsed value."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}:forbidden",)
        return
    for keyword, (applicable_type, validator) in _KEYWORD_VALIDATORS.items():
        applies = keyword in schema and (
            applicable_type is None or _has_type(value, applicable_type)
        )
        if applies and not validator(value, schema[keyword]):
            yield f"{path}:{keyword}"
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from iter_schema_violations(
                value[name], properties.get(name, additional_schema), f"{path}.{name}"
            )
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _has_type(value: Any, expected_types: str | list[str]) -> bool:
    type_names = [expected_types] if isinstance(expected_types, str) else expected_types
    return any(type(value) in _JSON_TYPES[name] for name in type_names)


def _to_normalized_json(value: Any) -> str:
    return canonical(parse_strict_json(canonical(value)))


def _object(members: list[tuple[str, Any]]) -> dict:
    obj = dict(members)
    if len(obj) < len(members):
        raise ValueError("A key is repeated.")
    return obj


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is no finite number.")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _exceeds_depth(value: Any, max_depth: int) -> bool:
    if not isinstance(value, dict | list):
        return False
    children = value.values() if isinstance(value, dict) else value
    return max_depth == 0 or any(
        _exceeds_depth(child, max_depth - 1) for child in children
    )
