"""Strict JSON (RFC 8259) parsing on top of Spark's variant type.

Nested values are never extracted as separate variants. Spark uses several stack frames per nesting
level to copy and describe those, so one deeply nested message could crash an executor.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from fundwright.functions.text import string_literal

# The parser is recursive, and deeper nesting could overflow an executor's stack.
MAX_DEPTH = 2000

_UNLIMITED = 2**31 - 1
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": MAX_DEPTH + 1,
}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SURROGATE = string_literal(r"\\u[dD]")


def decode_utf8(binary: str) -> str:
    """Decode `binary` as UTF-8, returning null if it is invalid."""
    return f"try_validate_utf8(CAST({binary} AS STRING))"


def normalize_quotes(text: str) -> str:
    """Replace all single quotes with double quotes so that a dict repr can be parsed as JSON."""
    return f"replace({text}, '\\'', '\"')"


def get_typed_field(document: str, path: str, schema: str) -> str:
    """Extract the value at the dotted, case-sensitive `path` as `schema`; null if the cast fails.

    Only JSON strings can be cast to `binary`, whereas any value can be cast to `string`.
    """
    return f"try_variant_get({document}, '$[0].{path}', '{schema}')"


def get_string_field(document: str, path: str) -> str:
    """Extract the string at `path`, returning null for any other JSON type."""
    return f"CAST({get_typed_field(document, path, 'binary')} AS STRING)"


def with_json_object(df: DataFrame, output_col: str, text_col: str) -> DataFrame:
    """Parse `text_col` into `output_col`, which is null unless the text is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel: the hash is parsed as the second element only if
    nothing but whitespace follows the object. The output document is that array; read it with
    `get_typed_field` and `get_string_field`.

    Strings and numbers may be of any length that a variant can hold, and nesting is limited to
    `MAX_DEPTH`. For duplicate keys, the last value is used. Spark only offers a session-level
    setting for this, read at execution time, so this function enables it and does not restore it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    options = ", ".join(
        f"'{option}', '{value}'" for option, value in _PARSER_OPTIONS.items()
    )
    sentinel = f"xxhash64({text_col})"
    parse_expr = f"from_json(concat('[', {text_col}, ',', {sentinel}, ']'), 'variant', map({options}))"
    is_fully_parsed = f"try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel}"
    is_object = f"startswith(trim(LEADING ' \\t\\r\\n' FROM {text_col}), '{{')"
    parsed_df = evaluate_once(df, "_sealed", parse_expr)
    document = f"CASE WHEN {is_fully_parsed} AND {is_object} THEN _sealed END"
    return evaluate_once(parsed_df, output_col, document).drop("_sealed")


def with_string_replaced(text: str, field: str, value: str) -> str:
    """Replace the string in a top-level `field` of the valid JSON object `text` with `value`.

    All other characters are preserved. The text is tokenized into braces, members named `field` and
    the text between them, and the last such member at depth 1 is overwritten. It must exist.
    """
    member_pattern = rf"{_field_name_pattern(field)}\s*+{_STRING}"
    token_pattern = (
        rf'{member_pattern}|[{{}}]|(?:[^"{{}}]++|(?!{member_pattern}){_STRING})++'
    )
    replacement = string_literal(f"{json.dumps(field)}: {json.dumps(value)}")
    is_target = f"seen.depth = 1 AND part RLIKE {string_literal(f'^{member_pattern}')}"
    return f"""aggregate(
        regexp_extract_all({text}, {string_literal(token_pattern)}, 0),
        struct(0 AS depth, 1 AS next, 1 AS start, 0 AS size),
        (seen, part) -> struct(
            seen.depth + INT(part = '{{') - INT(part = '}}') AS depth,
            seen.next + length(part) AS next,
            IF({is_target}, seen.next, seen.start) AS start,
            IF({is_target}, length(part), seen.size) AS size),
        seen -> overlay({text} PLACING {replacement} FROM seen.start FOR seen.size))"""


def get_raw_field(document: str, text: str, field: str) -> str:
    """Extract the raw JSON of a top-level `field` of `document`, which was parsed from `text`.

    A missing field yields JSON `null`. Variants round extreme numbers and lose unpaired surrogates,
    so all values except plain strings are sliced from `text` after the last matching key at depth 1.
    """
    value = get_string_field(document, field)
    key_pattern = _field_name_pattern(field)
    token_pattern = (
        rf'{key_pattern}|[\[\]{{}},]|(?:[^"\[\]{{}},]++|(?!{key_pattern}){_STRING})++'
    )
    is_value_start = (
        f"seen.depth = 1 AND part RLIKE {string_literal(f'^{key_pattern}')}"
    )
    is_value_end = "seen.depth = 1 AND part IN (',', '}') AND seen.stop < seen.start"
    raw_value = f"""aggregate(
        regexp_extract_all({text}, {string_literal(token_pattern)}, 0),
        struct(0 AS depth, 1 AS next, 0 AS start, 0 AS stop),
        (seen, part) -> struct(
            seen.depth + INT(part IN ('{{', '[')) - INT(part IN ('}}', ']')) AS depth,
            seen.next + length(part) AS next,
            IF({is_value_start}, seen.next + length(part), seen.start) AS start,
            IF({is_value_end}, seen.next, seen.stop) AS stop),
        seen -> IF(seen.start = 0, 'null',
            btrim(substring({text}, seen.start, seen.stop - seen.start), ' \\t\\r\\n')))"""
    is_plain_string = f"{value} IS NOT NULL AND NOT {text} RLIKE {_SURROGATE}"
    return f"IF({is_plain_string}, to_json(CAST({value} AS VARIANT)), {raw_value})"


def evaluate_once(df: DataFrame, output_col: str, expression: str) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Predicate pushdown through a projection inlines the expression at every reference to the column.
    Exploding a single-element array blocks the pushdown.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {output_col}")


def _field_name_pattern(field: str) -> str:
    """Build a regex for the quoted key `field` and its colon, allowing Unicode escapes in the key."""
    char_patterns = (
        rf"(?:\x{{{ord(char):x}}}|\\u(?i:{ord(char):04x}))" for char in field
    )
    return rf'"{"".join(char_patterns)}"\s*+:'
