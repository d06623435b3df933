"""Column expressions shared by the operators: tokens, fields and integers."""

from linetally.functions.fields import (
    field,
    field_count,
    has_fields,
    int32_or_null,
    is_int32_text,
    split_fields,
)
from linetally.functions.text import TOKEN_REGEX, byte_length, tokens

__all__ = [
    "TOKEN_REGEX",
    "byte_length",
    "field",
    "field_count",
    "has_fields",
    "int32_or_null",
    "is_int32_text",
    "split_fields",
    "tokens",
]
