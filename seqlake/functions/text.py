"""String, list and date expressions used across the readers and converters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base pairing for reverse complements: A<->T and C<->G in both cases; N, n and '-' map to
# themselves because translate leaves characters outside the first list unchanged.
COMPLEMENT_FROM = "ACGTacgt"
COMPLEMENT_TO = "TGCAtgca"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reverse_complement(c: Column | str) -> Column:
    """Reverse a sequence and swap each base for its pair, keeping case."""
    return F.reverse(F.translate(_col(c), COMPLEMENT_FROM, COMPLEMENT_TO))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed run of digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def integer_list(c: Column | str, element_type: str = "bigint") -> Column:
    """A comma list with trailing commas (``1,2,3,``) as an array; bad items become NULL."""
    items = F.split(F.regexp_replace(_col(c), ",+$", ""), ",")
    return F.transform(items, lambda x: F.when(is_integer_text(x), x.try_cast(element_type)))


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def replace_last_extension(c: Column | str, extension: str) -> Column:
    """Replace the file name's last ``.ext`` (or append when there is none)."""
    return F.concat(F.regexp_replace(_col(c), r"\.[^./]*$", ""), F.lit(extension))


def base_name(c: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(c), "/", -1)


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest (``fruit fly`` -> ``Fruit fly``)."""
    s = _col(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, F.lit(2), F.length(s))))


def quarter_label(c: Column | str) -> Column:
    """The calendar quarter of a date as ``YYYY-Q``."""
    d = _col(c)
    return F.concat_ws("-", F.year(d).cast("string"), F.quarter(d).cast("string"))
