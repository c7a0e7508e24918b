"""Parse, validate and serialize the JSON of a single tool call."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal, InvalidOperation
from json.encoder import encode_basestring
from typing import Any

MAX_DEPTH = 100
JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, Decimal),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema keyword to the type it applies to and a predicate on (value, keyword value).
LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

Schema = Mapping[str, Any] | bool


def parse_json(text: str) -> Any:
    """Parse strict JSON, reading whole numbers in any notation as ``int`` and others as ``Decimal``.

    Duplicate keys, numbers too large for a double, lone surrogates and nesting beyond ``MAX_DEPTH``
    have no canonical form, so they raise ``ValueError`` like any other malformed input.
    """
    number_hooks = dict.fromkeys(
        ("parse_int", "parse_float", "parse_constant"), _parse_number
    )
    try:
        value = json.loads(text, object_pairs_hook=_build_object, **number_hooks)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    _check_depth(value, MAX_DEPTH)
    canonical_json(value).encode()
    return value


def canonical_json(value: Any) -> str:
    """Serialize a value canonically: keys in code point order, no whitespace, minimal escapes."""
    if isinstance(value, str):
        return encode_basestring(value)
    if isinstance(value, dict):
        members = (
            f"{canonical_json(key)}:{canonical_json(value[key])}"
            for key in sorted(value)
        )
        return f"{{{','.join(members)}}}"
    if isinstance(value, list):
        return f"[{','.join(map(canonical_json, value))}]"
    return str(value).lower() if isinstance(value, Decimal) else json.dumps(value)


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses a keyword that ``iter_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - LIMIT_KEYWORDS.keys()
        - STRUCTURAL_KEYWORDS
        - ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported JSON Schema keywords: {sorted(unsupported)}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *subschemas,
        *schema.get("anyOf", []),
        *schema.get("properties", {}).values(),
    ]:
        check_schema(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield each schema violation in a value, formatted as ``path keyword``."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path} not allowed"
        return
    allowed_types = schema.get("type", list(JSON_TYPES))
    type_names = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    if not any(type(value) in JSON_TYPES[type_name] for type_name in type_names):
        yield f"{path} type"
    if "enum" in schema and not any(
        _json_equal(value, option) for option in schema["enum"]
    ):
        yield f"{path} enum"
    if "anyOf" in schema and all(
        any(iter_violations(value, option)) for option in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    for keyword, (type_name, predicate) in LIMIT_KEYWORDS.items():
        applies = keyword in schema and type(value) in JSON_TYPES[type_name]
        if applies and not predicate(
            value, _normalize_schema_constant(schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for key in sorted(value):
            yield from iter_violations(
                value[key], properties.get(key, additional), f"{path}.{key}"
            )


def _json_equal(value: Any, constant: Any) -> bool:
    return canonical_json(value) == canonical_json(_normalize_schema_constant(constant))


def _normalize_schema_constant(constant: Any) -> Any:
    """Convert floats to exact numbers, so a schema's 0.1 is one tenth, not the nearest double."""
    may_contain_floats = isinstance(constant, float | list | dict)
    return parse_json(canonical_json(constant)) if may_contain_floats else constant


def _parse_number(text: str) -> int | Decimal:
    if not math.isfinite(float(text)):
        raise ValueError(f"not a finite number: {text}")
    try:
        number = Decimal(text)
    except InvalidOperation as error:
        raise ValueError(f"exponent out of range: {text}") from error
    sign, digits, exponent = number.as_tuple()
    significant_digits = bytes(digits).rstrip(b"\0")
    exponent += len(digits) - len(significant_digits)
    if exponent >= 0 or not significant_digits:
        return int(number) if significant_digits else 0
    return Decimal((sign, tuple(significant_digits), exponent))


def _build_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return members


def _check_depth(value: Any, remaining_depth: int) -> None:
    if isinstance(value, list | dict):
        if not remaining_depth:
            raise ValueError("nested too deeply")
        for item in value.values() if isinstance(value, dict) else value:
            _check_depth(item, remaining_depth - 1)
