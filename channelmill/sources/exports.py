"""Parsing for JSON Lines exports of a document store, whose documents have no fixed schema."""

import re
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from channelmill.entities import (
    CHANNELS,
    COMMENTS,
    ENTITIES,
    PLAYLISTS,
    VIDEOS,
    Entity,
    FieldKind,
)
from channelmill.sources.catalog import DOCUMENT_HEADER_FIELDS
from channelmill.sources.landed import READ_OPTIONS

# Names that older stores used for the four sections.
LEGACY_SECTION_NAMES = {
    CHANNELS: "Channel_information",
    PLAYLISTS: "Playlist_Information",
    VIDEOS: "Video_Details",
    COMMENTS: "Comment_Details",
}

# Matches a field whose value is an unquoted number. A quote directly after a word character
# always closes a string, so this cannot match inside one.
BARE_NUMBER = (
    r'("(?<=\w")\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)

# Matches a JSON string from its opening quote. The marker is inserted right after that quote.
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
STRING_MARKER = "_"

# In exports written by this library, this field identifies the stored row a line came from.
HEADER_FIELD = "stored_as"

WRITE_OPTIONS = {"ignoreNullFields": "false"}


def as_export_line() -> Column:
    """Serialize a document store row as one JSON object, including null fields."""
    header = struct(*DOCUMENT_HEADER_FIELDS).alias(HEADER_FIELD)
    sections = (entity.section for entity in ENTITIES)
    return to_json(struct(header, *sections), WRITE_OPTIONS)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text`, adding `is_document`, `stored_as` and the four section columns.

    `is_document` is true if the line is exactly one JSON object. Each section is read by its
    current name, falling back to its legacy name. A single object is treated as a one-element
    array, any other non-array value as an empty section, and a non-object element as null. For
    duplicate keys, the last value wins. Only lines written by `as_export_line` have `stored_as`.

    Because the schema varies, each nesting level is first parsed as a string. Every string and key
    is prefixed with a marker beforehand, to distinguish an object from a string containing JSON.
    Lines that exactly match the `as_export_line` format have a known schema and are parsed once.
    """
    # Raw values are strings, so quote numbers before parsing to preserve their exact digits.
    quoted = regexp_replace("line_text", BARE_NUMBER, '$1"$2"')
    marked = regexp_replace(quoted, JSON_STRING_PATTERN, f'"{STRING_MARKER}$1')
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the line in an
    # array followed by its checksum, which is the second element only if the line is one value.
    checksum = xxhash64("line_text")
    wrapped = concat(lit('{"values":['), marked, lit(',{"seal":'), checksum, lit("}]}"))
    # Parse into a map because, unlike struct fields, map keys may differ only by case.
    parsed = from_json(
        wrapped, "values array<map<string, string>>, unparsed string", READ_OPTIONS
    )
    checksum_matches = get("parsed.values", 1)["seal"] == checksum.cast("string")
    is_well_formed = isnull("parsed.unparsed") & checksum_matches
    return (
        _with_round_trip_row(lines)
        .withColumn("parsed", when(isnull("own"), parsed))
        # The explode blocks predicate pushdown, which would re-parse each line for every reference.
        .withColumn(
            "fields", explode(array(when(is_well_formed, get("parsed.values", 0))))
        )
        .selectExpr(
            *lines.columns,
            "own IS NOT NULL OR fields IS NOT NULL AS is_document",
            f"coalesce(own.{HEADER_FIELD}, {_header_expr()}) AS {HEADER_FIELD}",
            *(
                f"coalesce(own.{e.section}, {_section_expr(e)}) AS {e.section}"
                for e in ENTITIES
            ),
        )
    )


def _with_round_trip_row(lines: DataFrame) -> DataFrame:
    """Add `own`: the line parsed with the store's schema, or null if it does not round-trip."""
    header_schema = ", ".join(map(" ".join, DOCUMENT_HEADER_FIELDS.items()))
    sections = (f"{entity.section} array<{entity.record_type}>" for entity in ENTITIES)
    schema = ", ".join([f"{HEADER_FIELD} struct<{header_schema}>", *sections])
    text = col("line_text")
    parsed = when(text.startswith(f'{{"{HEADER_FIELD}":'), from_json(text, schema))
    verified = when(to_json("own", WRITE_OPTIONS) == text, col("own"))
    return lines.withColumn("own", parsed).withColumn("own", verified)


def _field_expr(name: str) -> str:
    """Build SQL for the last value of field `name`, since a parsed map keeps duplicate keys."""
    return f"try_element_at(filter(map_entries(fields), f -> f.key = '{STRING_MARKER}{name}'), -1).value"


def _header_expr() -> str:
    """Build SQL for the header. Its numbers were quoted, so they are parsed as strings and cast."""
    schema = ", ".join(map(" ".join, DOCUMENT_HEADER_FIELDS.items()))
    string_schema = re.sub(r"\b(big)?int\b", "string", schema)
    return f"try_cast(from_json({_strip_marker(_field_expr(HEADER_FIELD))}, '{string_schema}') AS struct<{schema}>)"


def _section_expr(entity: Entity) -> str:
    def value_expr(name: str, kind: FieldKind) -> str:
        raw_value = f"raw.{STRING_MARKER}{name}"
        tags = f"transform(from_json({raw_value}, 'array<string>'), tag -> {_strip_marker('tag')})"
        return (
            f"{tags if kind is FieldKind.TAGS else _strip_marker(raw_value)} AS {name}"
        )

    section = f"coalesce({_field_expr(entity.section)}, {_field_expr(LEGACY_SECTION_NAMES[entity])})"
    elements = f"""CASE left({section}, 1) WHEN '[' THEN from_json({section}, 'array<string>')
                        WHEN '{{' THEN array({section}) ELSE array() END"""
    schema = ", ".join(f"{STRING_MARKER}{name} string" for name in entity.fields)
    raw_records = f"transform({elements}, e -> IF(startswith(e, '{{'), from_json(e, '{schema}'), NULL))"
    record = f"struct({', '.join(starmap(value_expr, entity.fields.items()))})"
    return f"transform({raw_records}, raw -> IF(raw IS NULL, NULL, {record}))"


def _strip_marker(expr: str) -> str:
    """Build SQL that strips markers, yielding a string's original value or other values as JSON."""
    return f"""IF(startswith({expr}, '{STRING_MARKER}'), substr({expr}, {len(STRING_MARKER) + 1}),
                  regexp_replace({expr}, r'"{STRING_MARKER}{JSON_STRING_PATTERN[1:]}', '"$1'))"""
