"""Name normalisation, usable from the DataFrame API and from SQL text."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import CONTROL_OR_SPACE, _col, trim_control

SQL_FUNCTION = "normalize_name"


def normalize_name(c: Column | str) -> Column:
    """Trim characters at or below U+0020, then upper-case by full Unicode rules.

    'ß' becomes 'SS'; null stays null.
    """
    return F.upper(trim_control(_col(c)))


def register_functions(spark: SparkSession) -> None:
    """Make ``normalize_name(text)`` callable by name from SQL in this session.

    It is declared as a SQL function, so queries inline it into generated
    code instead of calling out to Python.
    """
    pattern = rf"^[{CONTROL_OR_SPACE}]+|[{CONTROL_OR_SPACE}]+$".replace("\\", "\\\\")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {SQL_FUNCTION}(name STRING) RETURNS STRING "
        f"RETURN upper(regexp_replace(name, '{pattern}', ''))"
    )
