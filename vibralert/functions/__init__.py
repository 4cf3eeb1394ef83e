"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from vibralert.functions.numbers import NUMBER_TEXT_PATTERN, is_number_text, number_from_text
from vibralert.functions.json import STRICT_JSON, parse_json_once
from vibralert.functions.text import double_text

__all__ = [
    "NUMBER_TEXT_PATTERN",
    "STRICT_JSON",
    "double_text",
    "is_number_text",
    "number_from_text",
    "parse_json_once",
]
