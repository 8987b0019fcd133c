"""Column expressions shared by every job."""

from .ids import ID_MASK, assign_ids, vertex_id
from .numbers import (
    is_amount_text, is_integer_text, parse_amount, parse_amount_double, parse_int32,
    parse_int64,
)
from .text import EDGE_SEP, TRANSFER_SEP, byte_length, field, fields, strip_cr, utf8
from .tokens import normalized_tokens, space_tokens

__all__ = [
    "ID_MASK", "assign_ids", "vertex_id", "is_amount_text", "is_integer_text",
    "parse_amount", "parse_amount_double", "parse_int32", "parse_int64", "EDGE_SEP",
    "TRANSFER_SEP", "byte_length", "field", "fields", "strip_cr", "utf8",
    "normalized_tokens", "space_tokens",
]
