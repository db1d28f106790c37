"""SQL expressions for parsing names and paths and detecting code changes between rows."""

from __future__ import annotations


def string_literal(text: str) -> str:
    """Format `text` as a SQL literal, escaping quotes, backslashes and `${...}` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def extract_parenthesized_code(name: str) -> str:
    """Extract the trimmed text between the first `(` and the next `)`, or null if there is no pair."""
    return f"trim(get(regexp_extract_all({name}, '^[^(]*[(]([^)]*)[)]', 1), 0))"


def extract_file_name(path: str) -> str:
    """Extract the text after the last `/` of `path`, or the whole path if it has no `/`."""
    return f"substring_index({path}, '/', -1)"


def extract_directory(path: str) -> str:
    """Return `path` up to and including its last `/`, or `/` if it has none."""
    return f"concat(left({path}, length({path}) - length({extract_file_name(path)}) - 1), '/')"


def trim_to_null(text: str) -> str:
    """Trim spaces from `text`, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def parse_iso_date(text: str) -> str:
    """Parse `text` as yyyy-MM-dd, returning null for other formats and invalid dates."""
    return f"try_cast(regexp_substr({text}, r'\\A(?!0000)\\d{{4}}-\\d\\d-\\d\\d\\z') AS DATE)"


def changed_from(code: str, previous: str, current: str) -> str:
    """Check whether a value changed from `code`. A change to null does not count."""
    return f"({previous} = {string_literal(code)} AND {current} != {previous})"


def changed_to(code: str, previous: str, current: str) -> str:
    """Check whether a value changed to `code`. A change from null counts."""
    return f"({current} = {string_literal(code)} AND NOT {previous} <=> {string_literal(code)})"
