"""Column functions: type families, JSON validity, exact text conversion, rendering, comparison."""

from keyshift.functions.compare import differing_columns, same
from keyshift.functions.convert import boolean_from_text, decimal_from_text, strip_space
from keyshift.functions.json import is_valid_json_text, json_valid
from keyshift.functions.render import render_delete, render_value, render_write
from keyshift.functions.types import family, fits, is_scalar

__all__ = [
    "boolean_from_text", "decimal_from_text", "differing_columns", "family", "fits",
    "is_scalar", "is_valid_json_text", "json_valid", "render_delete", "render_value",
    "render_write", "same", "strip_space",
]
