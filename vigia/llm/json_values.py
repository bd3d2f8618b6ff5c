"""Strict parsing, canonical serialization and schema validation of JSON values."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any]

MAX_DEPTH = 64

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema constraint keyword to the type it applies to and its predicate.
_LIMITS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_SUPPORTED_KEYWORDS = {
    *_LIMITS,
    *(
        "type",
        "enum",
        "anyOf",
        "items",
        "properties",
        "required",
        "additionalProperties",
    ),
    *("$schema", "title", "description", "default", "examples", "format"),
}


def to_canonical_json(value: Any) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and no ASCII escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parsed(text: str) -> Any:
    """Parse JSON text, converting whole numbers such as 1.0 and 1e2 to integers.

    Raises ValueError if the value has no canonical form: duplicate keys, non-finite numbers,
    unpaired surrogates and nesting deeper than `MAX_DEPTH` are all rejected.
    """
    try:
        value = json.loads(
            text, object_pairs_hook=_object_pairs_hook, parse_float=_parse_number
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    if any(depth > MAX_DEPTH for depth, _ in walk_json(value)):
        raise ValueError("nested too deeply")
    to_canonical_json(value).encode()
    return value


def walk_json(value: Any) -> Iterator[tuple[int, Any]]:
    """Yield `(depth, node)` for a value and every value nested in it."""
    stack = [(0, value)]
    while stack:
        depth, node = stack.pop()
        yield depth, node
        if isinstance(node, (dict, list)):
            children = node.values() if isinstance(node, dict) else node
            stack.extend((depth + 1, child) for child in children)


def check_schema(schema: Schema | bool) -> None:
    """Raise ValueError if the schema uses a keyword `iter_schema_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_schema(subschema)


def get_reference_id(value: Any) -> str | None:
    """Return the id from a `{"$ref": id}` reference to another call's result, or None."""
    is_reference = (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )
    return value["$ref"] if is_reference else None


def iter_schema_violations(
    value: Any, schema: Schema | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each schema violation. A reference matches any type."""
    if schema is False:
        yield f"{path} not allowed"
    if isinstance(schema, bool) or get_reference_id(value) is not None:
        return
    declared_type = schema.get("type", list(_TYPES))
    types = [declared_type] if isinstance(declared_type, str) else declared_type
    if not any(type(value) in _TYPES[name] for name in types):
        yield f"{path} type"
    enum_values = (
        to_canonical_json(parsed(to_canonical_json(option)))
        for option in schema.get("enum", ())
    )
    if "enum" in schema and to_canonical_json(value) not in enum_values:
        yield f"{path} enum"
    if "anyOf" in schema and all(
        any(iter_schema_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    for keyword, (type_name, predicate) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[type_name]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key} required"
            for key in schema.get("required", ())
            if key not in value
        )
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            property_schema = schema.get("properties", {}).get(key, additional_schema)
            yield from iter_schema_violations(
                value[key], property_schema, f"{path}.{key}"
            )


def _object_pairs_hook(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(value := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return value


def _parse_number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value
