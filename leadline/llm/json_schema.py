"""JSON Schema validation, implemented as column expressions on Spark's VARIANT type."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

Schema = Mapping[str, Any]

# Regex matching the prefix of the `schema_of_variant` result for each JSON type.
_TYPE_PATTERNS = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
}
# Range and size keywords, mapped to the JSON type they apply to and the comparison that must hold.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
_VALIDATION_KEYWORDS = {
    *("type", "enum", "const", "pattern", "items", "uniqueItems", *_BOUND_KEYWORDS),
    *(
        "properties",
        "required",
        "additionalProperties",
        "allOf",
        "anyOf",
        "oneOf",
        "not",
        "$ref",
    ),
}
_ANNOTATION_KEYWORDS = {
    *("$schema", "$comment", "$defs", "definitions"),
    *("title", "description", "default", "examples", "format", "deprecated"),
}


def parse_json_strict(text: Column) -> Column:
    """Parse text as a single JSON value with sorted keys; return null if malformed or a key is duplicated."""
    # Spark ignores anything after the first value. Wrap the text in an array to detect trailing content.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return when(
        try_variant_get(wrapped, "$[1]", "long") == sentinel, try_parse_json(text)
    )


def find_violations(
    value: Column, schema: Schema | bool, path: str = "$", ancestors: tuple = ()
) -> Column:
    """Return a value's schema violations as `path: keyword` strings. A missing (SQL null) value has none.

    `ancestors` holds the schemas traversed to reach this one. To avoid partial validation, a schema with
    an unsupported keyword or an external or recursive `$ref` raises `ValueError`.
    """
    if isinstance(schema, bool):
        schema = {} if schema else {"not": {}}
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"cannot check {sorted(unsupported)} at {path}")
    if any(schema is ancestor for ancestor in ancestors):
        raise ValueError(f"cannot check a recursive $ref at {path}")
    schema_stack = (*ancestors, schema)

    def validate(
        subschema: Schema | bool, instance: Column = value, path_suffix: str = ""
    ) -> Column:
        return find_violations(instance, subschema, path + path_suffix, schema_stack)

    def validate_each(
        subschema: Schema | bool, instances: Column, path_suffix: str
    ) -> Column:
        return flatten(
            transform(
                instances, lambda instance: validate(subschema, instance, path_suffix)
            )
        )

    checks = [
        *_leaf_keyword_checks(value, schema),
        *_combinator_checks(value, schema, validate),
    ]
    violations = [
        when(is_violated, lit([path + message])) for is_violated, message in checks
    ]
    violations += map(validate, schema.get("allOf", ()))
    if "$ref" in schema:
        violations.append(validate(_resolve_ref(schema_stack[0], schema["$ref"])))
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            validate(subschema, try_element_at(_fields(value), lit(name)), f".{name}")
        )
    if isinstance(schema.get("additionalProperties"), Mapping):
        violations.append(
            validate_each(
                schema["additionalProperties"],
                _additional_property_values(value, schema),
                ".*",
            )
        )
    if "items" in schema:
        violations.append(validate_each(schema["items"], _array_items(value), "[]"))
    empty_array = array().cast("array<string>")
    return array_distinct(
        concat(
            empty_array, *(coalesce(messages, empty_array) for messages in violations)
        )
    )


def _leaf_keyword_checks(value: Column, schema: Schema) -> Iterator[tuple[Column, str]]:
    """Yield (violation condition, message suffix) for each keyword that has no subschema."""
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ~array_contains(
            array(*(_has_type(value, name) for name in allowed_types)), True
        ), ": type"
    if "enum" in schema:
        yield ~to_json(value).isin(*map(_to_canonical_json, schema["enum"])), ": enum"
    if "const" in schema:
        yield to_json(value) != _to_canonical_json(schema["const"]), ": const"
    for keyword, (json_type, compare) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            yield _has_type(value, json_type) & ~compare(
                _value_or_length(value, json_type), schema[keyword]
            ), f": {keyword}"
    if "pattern" in schema:
        yield _has_type(value, "string") & ~value.try_cast("string").rlike(
            schema["pattern"]
        ), ": pattern"
    if schema.get("uniqueItems"):
        serialised = transform(_array_items(value), lambda item: to_json(item))
        yield array_distinct(serialised) != serialised, ": uniqueItems"
    for name in schema.get("required", ()):
        yield ~map_contains_key(_fields(value), name), f".{name}: required"
    if schema.get("additionalProperties") is False:
        yield array_size(
            _additional_property_values(value, schema)
        ) > 0, ": additionalProperties"


def _combinator_checks(
    value: Column, schema: Schema, validate: Callable
) -> Iterator[tuple[Column, str]]:
    """Yield (violation condition, message suffix) for `anyOf`, `oneOf` and `not`."""

    def count_matches(keyword: str) -> Column:
        subschemas = [schema[keyword]] if keyword == "not" else schema[keyword]
        if not subschemas:
            raise ValueError(f"{keyword} needs at least one schema")
        return when(
            value.isNotNull(),
            sum(
                (size(validate(subschema)) == 0).cast("int") for subschema in subschemas
            ),
        )

    if "anyOf" in schema:
        yield count_matches("anyOf") == 0, ": anyOf"
    if "oneOf" in schema:
        yield count_matches("oneOf") != 1, ": oneOf"
    if "not" in schema:
        yield count_matches("not") == 1, ": not"


def _resolve_ref(root: Schema, reference: str) -> Schema | bool:
    """Resolve a JSON pointer such as `#/$defs/place` against the root schema."""
    base, *segments = reference.split("/")
    target = root if base == "#" else None
    for segment in segments:
        target = (
            target.get(segment.replace("~1", "/").replace("~0", "~"))
            if isinstance(target, Mapping)
            else None
        )
    if not isinstance(target, Mapping | bool):
        raise ValueError(f"cannot follow the $ref {reference!r}")
    return target


def _value_or_length(value: Column, json_type: str) -> Column:
    """Return the value of a number, or the length of a string, array or object."""
    if json_type == "number":
        return value.try_cast("double")
    if json_type == "string":
        return length(value.try_cast("string"))
    return size(_array_items(value) if json_type == "array" else _fields(value))


def _to_canonical_json(constant: object) -> Column:
    return to_json(parse_json(lit(json.dumps(constant))))


def _additional_property_values(value: Column, schema: Schema) -> Column:
    """Return the values of properties not declared in the schema's `properties`."""
    declared = list(schema.get("properties", ()))
    return map_values(map_filter(_fields(value), lambda key, _: ~key.isin(declared)))


def _array_items(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return schema_of_variant(value).rlike(f"^({_TYPE_PATTERNS[json_type]})")


def _fields(value: Column) -> Column:
    return value.try_cast("map<string, variant>")
