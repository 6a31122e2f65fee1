"""Column expressions and row helpers shared by the operators. All of them stay inside the JVM."""

from seqlake.functions.text import (
    base_name,
    capitalize_first,
    integer_list,
    is_integer_text,
    quarter_label,
    replace_last_extension,
    reverse_complement,
    strip_trailing_cr,
)
from seqlake.functions.rows import keep_rows

__all__ = [
    "base_name",
    "capitalize_first",
    "integer_list",
    "is_integer_text",
    "keep_rows",
    "quarter_label",
    "replace_last_extension",
    "reverse_complement",
    "strip_trailing_cr",
]
