"""Column helpers for landed CSV text: null tokens, stripping and number parsing.

Feed cells arrive as text exactly as published.  These helpers turn that
text into typed values with built-in Spark expressions only, so they stay
inside whole-stage code generation and never fail a task on a bad cell.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that CSV readers conventionally read as missing values.  A cell
# equal to one of these (exact match, no trimming) is treated as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
)

# Outer white space as Python's str.strip sees it: the Unicode White_Space
# characters plus the four ASCII information separators.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

# Integer text: optional sign, digits, optional zero fraction ("2019.0").
LONG_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"
# Decimal or exponent number.
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@functools.cache
def _null_tokens() -> tuple[Column, ...]:
    # Built once per process: literals hold no column references, so the same
    # expressions serve every DataFrame.
    return tuple(F.lit(t) for t in NULL_TOKENS)


def nullify(c: Column | str) -> Column:
    """Null when the cell is null or a null token, else the cell unchanged.

    ``isin`` looks the cell up in a hash set; a search through an array of the
    tokens costs more than all other work on a cell.
    """
    c = as_col(c)
    return F.when(~c.isin(*_null_tokens()), c)


@functools.cache
def _white_space() -> Column:
    return F.lit(WHITE_SPACE)


def strip(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (null stays null).

    A character-set trim, not a regular expression.
    """
    return F.btrim(as_col(c), _white_space())


def parse_long(c: Column | str) -> Column:
    """Integer text (optionally with a zero fraction) as bigint, else null."""
    c = as_col(c)
    return F.when(c.rlike(LONG_PATTERN), F.substring_index(c, ".", 1).try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Decimal or exponent number text as double, else null."""
    c = as_col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def is_bad_long(c: Column | str) -> Column:
    """True for a present cell that cannot be read as a long."""
    c = nullify(c)
    return c.isNotNull() & parse_long(c).isNull()


def is_bad_double(c: Column | str) -> Column:
    """True for a present cell that cannot be read as a double."""
    c = nullify(c)
    return c.isNotNull() & parse_double(c).isNull()


def is_blank_or_nan(c: Column | str) -> Column:
    """Null, empty after stripping, or the text 'nan' in any case."""
    s = strip(c)
    return s.isNull() | s.isin("", *map("".join, itertools.product("nN", "aA", "nN")))


def csv_line(cells: Column) -> Column:
    """An array of texts as one line of a CSV file; null is an empty cell."""
    quoted = lambda c: F.when(c.rlike('[",\\r\\n]'), F.concat(
        F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)
    return F.array_join(F.transform(cells, quoted), ",", "")
