"""Current values of a versioned wide-column cell table, and the upkeep of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.session import run_folder
from logweave.sources.cells import append_cells, compact_cells, read_cells
from logweave.sources.cells import latest_cells as newest_versions
from logweave.sources.files import load_table


def latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every cell of ``wide_cells``."""
    return newest_versions(load_table(spark, tables_dir, "wide_cells"))


def cell_store_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells of ``wide_cells`` in a store after its files are merged, each version of a cell once."""
    store = run_folder(spark, "cell_store_compact")
    append_cells(load_table(spark, tables_dir, "wide_cells"), store)
    compact_cells(spark, store)
    return read_cells(spark, store)


# DuckDB SQL stating the result, over ``wide_cells``: every version of each cell, once.
CELL_STORE_COMPACT_SQL = "SELECT DISTINCT row_key, family, qualifier, value, version FROM wide_cells"

# DuckDB SQL stating the result, over ``wide_cells``: newest version of each cell.
LATEST_CELLS_SQL = """
SELECT DISTINCT c.row_key, c.family, c.qualifier, c.value, c.version
FROM wide_cells c
JOIN (SELECT row_key, family, qualifier, max(version) AS version
      FROM wide_cells GROUP BY row_key, family, qualifier) m
  ON c.row_key = m.row_key AND c.family = m.family AND c.qualifier = m.qualifier
 AND c.version = m.version
"""
