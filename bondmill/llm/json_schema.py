"""Strict parsing, canonical serialisation and schema validation for the JSON in tool calls."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

# Map JSON Schema types to Python types, and constraint keywords to their applicable type and predicate.
_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_MAX_NESTING = 100


def parse(text: str) -> Any:
    """Parse JSON, converting whole numbers to integers so that ``2.0`` and ``2`` serialise identically.

    Duplicate keys, non-finite numbers, lone surrogates and excessive nesting raise ``ValueError``.
    """

    def parse_number(literal: str) -> float | int:
        value = float(literal)
        if not math.isfinite(value):
            raise ValueError(f"{literal} is not a finite number")
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    def parse_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("A key is repeated")
        return obj

    try:
        value = json.loads(
            text,
            parse_float=parse_number,
            parse_constant=parse_number,
            object_pairs_hook=parse_object,
        )
        too_deep = _nesting_depth(value) > _MAX_NESTING
    except RecursionError:
        too_deep = True
    if too_deep:
        raise ValueError("Nested too deeply")
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialise a value to canonical JSON: sorted keys, compact separators and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_supported(schema: Schema) -> None:
    """Raise ``ValueError`` for a keyword that :func:`violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
        - _LIMITS.keys()
    ):
        raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
    element_schemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ]
    for subschema in (
        *element_schemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_supported(subschema)


def violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Validate a parsed value against the schema, yielding ``<path>: <keyword>`` for each violation."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: not allowed"]
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[json_type]
        for json_type in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path}: type"
    if "enum" in schema and canonical(value) not in map(
        canonical, parse(canonical(schema["enum"]))
    ):
        yield f"{path}: enum"
    if "anyOf" in schema and all(
        any(violations(value, option)) for option in schema["anyOf"]
    ):
        yield f"{path}: anyOf"
    for keyword, (json_type, predicate) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[json_type]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")
    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from violations(value[key], subschema, f"{path}.{key}")


def _nesting_depth(value: Any) -> int:
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )
    return 1 + max(map(_nesting_depth, children), default=0)
