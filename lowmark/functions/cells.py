"""Column expressions for raw spreadsheet cells: empty checks, null tokens and number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in exported sheets. Matching is case- and whitespace-sensitive.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def cell_at(index: Column | int) -> Column:
    """Return the element of ``cells`` at a zero-based index, or null if out of bounds."""
    return F.get("cells", index)


def is_non_empty(cell: Column) -> Column:
    """Return whether a cell is neither null nor an empty string."""
    return cell.isNotNull() & (cell != "")


def cell_text(cell: Column) -> Column:
    """Return the cell text unchanged, or null if it is a null token."""
    return F.when(~cell.isin(*NULL_TOKENS), cell)


def cell_number(cell: Column) -> Column:
    """Parse a plain decimal and round it up to an int. Return null for other text or on overflow.

    Rounding up keeps ``29.5`` from counting as low at a threshold of 30. It is done on the string,
    because casting to double would lose precision on a long fractional part.
    """
    trimmed = F.trim(cell)
    integer_part = F.substring_index(trimmed, ".", 1).try_cast("int")
    carry = trimmed.rlike(r"^\d++\.0*+[1-9]").cast("int")
    # Most level cells are null tokens, and a set lookup is much faster than a regex match.
    is_number = ~cell.isin(*NULL_TOKENS) & trimmed.rlike(r"^-?\d++(\.\d++)?\z")
    return F.when(is_number, F.try_add(integer_part, carry))
