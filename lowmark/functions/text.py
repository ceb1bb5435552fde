"""Normalization of manually entered text. Case conversion is ASCII-only and locale-independent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_header(cell: Column) -> Column:
    """A sheet heading spelled as a column name: ``Tri-Color Level`` is ``tri_color_level``."""
    return F.translate(F.trim(cell), ascii_uppercase + " -", ascii_lowercase + "__")


def clean_serial(serial_col: str) -> Column:
    """Trim, uppercase and strip leading zeros to normalize typing and spreadsheet variations."""
    return F.ltrim(
        F.translate(F.trim(serial_col), ascii_lowercase, ascii_uppercase), F.lit("0")
    )


def character_ngrams(text: Column, size: int) -> Column:
    """Return all character n-grams of length ``size``, or the whole text if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.substring(text, start, size))
