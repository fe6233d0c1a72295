"""Extract fields from the JSON text of an audit report.

Parsing is the main cost of nearly every job, so each job declares the fields it needs and a single
pass over the text reads those fields and skips the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, cached_property, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns holding the raw report JSON and the output of `parse_report`, respectively.
JSON_COLUMN = "report_json"
DOCUMENT_COLUMN = "report_document"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


@dataclass(frozen=True)
class JsonField:
    """A JSON field identified by its key path, with a `convert` function applied to its value.

    The value is null if it is missing, a parent is not an object, or it does not match `json_type`.
    Any value matches "string"; only a JSON number matches "double".
    """

    path: tuple[str, ...]
    convert: Callable[[Column], Column] = lambda value: value
    json_type: str = "string"

    @cached_property
    def column(self) -> Column:
        """The converted value. `DOCUMENT_COLUMN` must have been parsed with this field included."""
        return self.convert(_get_nested_value(F.col(DOCUMENT_COLUMN), self.path))


def array_field(path: tuple[str, ...], item_schema: str) -> JsonField:
    """Define a field for an array of objects with `item_schema`. Non-object items become null."""

    def convert_items(parsed: Column) -> Column:
        return F.coalesce(
            parsed,
            F.transform(
                _reparse_as_strings(path, "array<string>"),
                _make_object_parser(item_schema),
            ),
        )

    return JsonField(path, convert_items, f"array<{item_schema}>")


def map_entries_field(path: tuple[str, ...], value_schema: str) -> JsonField:
    """Define a field that reads an object with dynamic keys as an array of (key, value) entries."""

    def parse_entry(entry: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"),
            _make_object_parser(value_schema)(entry["value"]).alias("value"),
        )

    def convert_entries(parsed: Column) -> Column:
        fallback_entries = F.transform(
            F.map_entries(_reparse_as_strings(path, "map<string, string>")), parse_entry
        )
        return F.coalesce(F.map_entries(parsed), fallback_entries)

    return JsonField(path, convert_entries, f"map<string, {value_schema}>")


def parse_report(fields: Iterable[JsonField]) -> Column:
    """Build the `DOCUMENT_COLUMN` expression, parsing only `fields` from the report JSON."""
    schema_tree: dict = {}
    for field in fields:
        parent = schema_tree
        for key in field.path[:-1]:
            parent = parent.setdefault(key, {})
        parent[field.path[-1]] = field.json_type
    return _parse_as(_build_struct_ddl(schema_tree))


@cache
def is_json() -> Column:
    """Check whether the report text is exactly one valid JSON value."""

    def is_valid_parse(parsed: Column) -> Column:
        has_single_value = F.array_size(parsed["values"]).eqNullSafe(1)
        return (
            has_single_value
            & parsed["reached_end"].isNotNull()
            & parsed["flaw"].isNull()
        )

    # A corrupt record means either a syntax error or a type mismatch. A second parse that accepts
    # any type tells them apart. Wrapped in `exists`, it runs only for the few corrupt records.
    return is_valid_parse(F.col(DOCUMENT_COLUMN)) | F.exists(
        F.array(_parse_as("string")), is_valid_parse
    )


def is_json_object() -> Column:
    """Check whether the report text is exactly one valid JSON object."""
    return _get_nested_value(F.col(DOCUMENT_COLUMN), ()).isNotNull() & is_json()


def _parse_as(json_type: str) -> Column:
    # Spark stops after the first JSON value and ignores the rest. Inside an envelope, trailing
    # text either appears as a second value or prevents the parser from reaching the last key.
    envelope = F.concat(
        F.lit('{"values":['), JSON_COLUMN, F.lit('],"reached_end":true}')
    )
    schema = f"values array<{json_type}>, reached_end boolean, flaw string"
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _get_nested_value(parsed: Column, path: tuple[str, ...]) -> Column:
    return reduce(lambda parent, key: parent[key], path, F.get(parsed["values"], 0))


def _reparse_as_strings(path: tuple[str, ...], json_type: str) -> Column:
    """Reparse a collection as strings, since one mismatched item nulls it in the first parse."""
    parsed = parse_report([JsonField(path, json_type=json_type)])
    return F.when(
        F.col(DOCUMENT_COLUMN)["flaw"].isNotNull(), _get_nested_value(parsed, path)
    )


def _make_object_parser(schema: str) -> Callable[[Column], Column]:
    return lambda text: F.when(
        text.startswith("{"), F.from_json(text, schema, _STRICT_JSON_OPTIONS)
    )


def _build_struct_ddl(schema_tree: dict | str) -> str:
    if isinstance(schema_tree, str):
        return schema_tree
    return (
        "struct<"
        + ", ".join(
            f"`{key}`: {_build_struct_ddl(child)}" for key, child in schema_tree.items()
        )
        + ">"
    )
