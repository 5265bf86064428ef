"""Parsed records together with the raw lines that did not parse.

A parser returns one frame with every input row, the typed fields, a
boolean ``_ok`` and the raw text.  ``kept`` and ``rejected`` are two views
of it; ``write_split`` stores both in a single pass, partitioned by ``parse_status``,
so a large input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

OK = "_ok"
RAW = "_raw"
STATUS = "parse_status"


@dataclass(frozen=True)
class Parsed:
    """All rows of a parse: typed columns, ``_ok`` flag and ``_raw`` text.

    ``carried`` names those of ``columns`` that come from the input unparsed, such as
    a record's offset; set-aside rows keep them.  Null records are skipped.
    """

    rows: DataFrame
    columns: Sequence[str]
    carried: Sequence[str] = ()

    @property
    def kept(self) -> DataFrame:
        """Rows that parsed, with only the typed columns."""
        return self.rows.where(F.col(OK)).select(*self.columns)

    @property
    def valid(self) -> DataFrame:
        """Rows that parsed, with every column the parser produced."""
        return self.rows.where(F.col(OK)).drop(OK)

    @property
    def rejected(self) -> DataFrame:
        """Rows that did not parse, with their carried columns and raw text as ``raw``."""
        return self.rows.where(~F.col(OK) & F.col(RAW).isNotNull()).select(*self.carried, F.col(RAW).alias("raw"))

    def counts(self) -> DataFrame:
        """One row: ``total``, ``kept`` and ``dropped`` in a single pass."""
        return self.rows.agg(F.count(F.lit(1)).alias("total"),
                             F.count_if(F.col(OK)).alias("kept")) \
            .withColumn("dropped", F.col("total") - F.col("kept"))

    def write_split(self, path: str, fmt: str = "parquet") -> None:
        """Write kept rows and the quarantine in one job under ``path/parse_status=...``."""
        status = F.when(F.col(OK), F.lit("kept")).otherwise(F.lit("rejected"))
        out = self.rows.where(F.col(OK) | F.col(RAW).isNotNull()).select(
            *[F.col(c) if c in self.carried else F.when(F.col(OK), F.col(c)).alias(c) for c in self.columns],
            F.when(~F.col(OK), F.col(RAW)).alias("raw"), status.alias(STATUS))
        out.write.mode("overwrite").partitionBy(STATUS).format(fmt).save(path)

    def store(self, path: str) -> DataFrame:
        """Write kept rows and the quarantine in one pass; return the kept rows as stored."""
        self.write_split(path)
        # The schema is given, as a table without rows leaves no file to read it from.
        kinds = {f.name: f.dataType for f in self.rows.schema.fields}
        schema = StructType([StructField(name, kinds[name]) for name in self.columns]).add(STATUS, StringType())
        stored = self.rows.sparkSession.read.schema(schema).parquet(path)
        return stored.where(F.col(STATUS) == "kept").select(*self.columns)
