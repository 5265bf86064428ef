"""Text handling: trimming, blank tests, tokens and delimited fields.

Conventions shared by every parser in the package:

* "trimmed" removes leading and trailing characters at or below U+0020,
  the way Java's ``String.trim`` does (Spark's ``trim`` only strips spaces);
* white space between tokens is space, TAB, LF, VT, FF and CR;
* a delimited line has N fields when field N is non-empty and every later
  field is empty, the rule of Java's ``String.split``: trailing empty
  fields are not counted, leading and inner ones are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes: the six white-space characters, and control-or-space.
WHITESPACE = r" \t\n\x0B\f\r"
CONTROL_OR_SPACE = r"\x00-\x20"
TOKEN_PATTERN = rf"[^{WHITESPACE}]+"
# The characters U+0000 to U+0020 themselves, for character-set trimming.
CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.trim(_col(c), F.lit(CONTROL_CHARS))


def is_nonblank(c: Column | str) -> Column:
    """True when the text holds a character above U+0020; null stays null."""
    return _col(c).rlike(rf"[^{CONTROL_OR_SPACE}]")


def tokens(c: Column | str) -> Column:
    """Array of white-space separated tokens of a trimmed line, never empty strings."""
    return F.regexp_extract_all(trim_control(c), F.lit(TOKEN_PATTERN), 0)


def split_all(c: Column | str, pattern: str) -> Column:
    """Split on a regex keeping every field, trailing empty ones included."""
    return F.split(_col(c), pattern, -1)


def field_count(parts: Column, text: Column | None = None, sep_char: str | None = None) -> Column:
    """Number of fields of a split line, not counting trailing empty fields.

    With the split ``text`` and a single-character literal separator
    ``sep_char``, the trailing empty fields are exactly the separators at
    the end of the text, so the count comes from string lengths.  Otherwise
    the array is searched from the end for its last non-empty field.
    """
    if text is not None and sep_char is not None and len(sep_char) == 1:
        stripped = F.rtrim(text, F.lit(sep_char))
        trailing = F.char_length(text) - F.char_length(stripped)
        return F.when(stripped == "", F.lit(0)).otherwise(F.size(parts) - trailing)
    last_filled = F.array_position(F.reverse(F.transform(parts, lambda x: x != F.lit(""))), True)
    return F.when(last_filled == 0, F.lit(0)).otherwise(F.size(parts) - last_filled + 1)


def field(parts: Column, n: int) -> Column:
    """Field ``n`` (1-based) of a split line, null when absent."""
    return F.get(parts, n - 1)


def evaluate_once(df, expr: Column, name: str, keep: list[str | Column]):
    """Select ``keep`` plus ``expr`` as column ``name``, computed once per row.

    An expensive expression (a regex split) that feeds several fields and a
    filter would otherwise be copied by the optimizer into each field and
    into the pushed-down filter.  Producing it from a one-element
    ``explode`` makes it a generated column: later projections read it and
    filters on it stay above, so it is evaluated exactly once.
    """
    return df.select(*keep, F.explode(F.array(expr)).alias(name))
