"""String expressions: file names, labels, values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docket.config import DECIMAL_PLACES

# Unicode white space plus the information separators (U+001C..U+001F) that
# Python's str.strip() also removes, anchored at either end of the text.
_OUTER_SPACE = r"(?U)^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{2028}\x{2029}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{2028}\x{2029}]+$"

# A number as the weight extractor reads it: digits, an optional point, digits.
NUMBER_PATTERN = r"[0-9]+\.?[0-9]*"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stem(name) -> Column:
    """Text before the first '.'; the whole name when there is none."""
    return F.substring_index(_col(name), ".", 1)


def extension(name) -> Column:
    """Text after the first '.'; the whole name when there is none."""
    return F.element_at(F.split(_col(name), "[.]", 2), -1)


def mime_type(ext) -> Column:
    """'image/png' for exactly 'png', every other extension is sent as JPEG."""
    return F.when(_col(ext) == "png", F.lit("image/png")).otherwise(F.lit("image/jpeg"))


def clean_text(text) -> Column:
    """Strip outer white space, then turn each remaining newline into a space.

    Inner runs of spaces, tabs and carriage returns stay as they are.
    """
    return F.translate(F.regexp_replace(_col(text), _OUTER_SPACE, ""), "\n", " ")


def label(field_name) -> Column:
    """Observed label of a form row: the lower-cased name, a null name as ''."""
    return F.lower(F.coalesce(_col(field_name), F.lit("")))


def extract_number(value) -> Column:
    """First number of a value after deleting commas and spaces; null when the
    value is null or holds no ASCII digit."""
    return F.regexp_substr(F.translate(_col(value), ", ", ""), F.lit(NUMBER_PATTERN))


def decimal_place_check(number) -> Column:
    """True when the number has no point, ends with one, or has exactly the
    expected count of digits after it."""
    n = _col(number)
    return (~n.contains(".")) | n.endswith(".") | (
        F.length(F.substring_index(n, ".", -1)) == DECIMAL_PLACES
    )


def sha256_hex(content) -> Column:
    return F.sha2(_col(content), 256)
