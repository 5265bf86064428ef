"""Delimited text lines to typed records, setting aside lines that do not fit.

A line is trimmed of characters at or below U+0020 and split on a regex;
it fits when it has exactly as many fields as the schema (trailing empty
fields not counted, the rule of Java's ``String.split``) and every typed
field converts.  No quoting is recognised.  Conversions are strict:
integers are optional-sign digits within range, doubles plain or
scientific decimal notation, strings are kept as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from logweave.functions.parse import decimal_number, strict_int, strict_long
from logweave.functions.text import evaluate_once, field, field_count, split_all, trim_control
from logweave.operators.quarantine import OK, RAW, Parsed

FIELDS = "_parts"


def _convert(text: Column, data_type) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegerType):
        return strict_int(text)
    if isinstance(data_type, LongType):
        return strict_long(text)
    if isinstance(data_type, DoubleType):
        return decimal_number(text)
    raise TypeError(f"unsupported field type {data_type}")


TEXT = "_text"


def _literal_char(sep: str) -> str | None:
    """The separator character when ``sep`` is a single literal character."""
    if len(sep) == 1 and not sep.isalnum() and sep not in ".[]{}()\\*+?^$|":
        return sep
    if len(sep) == 2 and sep[0] == "\\" and not sep[1].isalnum():
        return sep[1]
    return None


def split_fields(lines: DataFrame, sep: str, column: str = "value", keep: Sequence[str] = (),
                 trim: bool = True) -> DataFrame:
    """``keep`` columns, the raw line as ``_raw``, the trimmed text as ``_text``
    and its fields as ``_parts``.

    The split is evaluated once per line (see ``evaluate_once``), however
    many fields and filters read it later.
    """
    text = trim_control(F.col(column)) if trim else F.col(column)
    trimmed = evaluate_once(lines, text, TEXT, [*keep, F.col(column).alias(RAW)])
    return evaluate_once(trimmed, split_all(F.col(TEXT), sep), FIELDS, [*keep, RAW, TEXT])


def parse_records(lines: DataFrame, sep: str, schema: StructType, column: str = "value",
                  keep: Sequence[str] = (), count_trailing_empty: bool = False) -> Parsed:
    """Typed records under ``schema`` from delimited lines, with the lines that do not fit.

    ``keep`` columns of the input (such as a partition and offset) are
    carried to the output, and ``rows`` also holds the trimmed line as
    ``_text``.  Null lines are neither kept nor set aside.
    """
    split = split_fields(lines, sep, column, keep)
    parts = F.col(FIELDS)
    n = F.size(parts) if count_trailing_empty else field_count(parts, F.col(TEXT), _literal_char(sep))
    typed = split.select(*keep, RAW, TEXT, n.alias("_n"),
                         *[_convert(field(parts, i + 1), f.dataType).alias(f.name)
                           for i, f in enumerate(schema.fields)])
    ok = F.col(RAW).isNotNull() & (F.col("_n") == len(schema.fields))
    for f in schema.fields:
        if not isinstance(f.dataType, StringType):
            ok = ok & F.col(f.name).isNotNull()
    return Parsed(typed.withColumn(OK, F.coalesce(ok, F.lit(False))), [*keep, *schema.fieldNames()], keep)
