"""Text files held as lines: tokens, word counts, stop tokens, whole files.

A token is a maximal run of characters other than space, TAB, LF, VT, FF
and CR, after the line is trimmed of characters at or below U+0020.  Case,
punctuation and Unicode are kept, so 'spark', 'Spark' and 'spark!' differ.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import is_nonblank, tokens, trim_control
from logweave.operators.rank import top_k
from logweave.session import checkpoint_root, run_folder
from logweave.sources.cells import append_cells, read_cells, to_cells
from logweave.sources.files import format_pairs, lines_to_files, load_table, timestamped, write_lines

CELLS_CONF = "spark.logweave.cells.path"
STOP_KIND = "stop"


def word_tokens(lines: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns, ``position`` from 1 and ``token``."""
    return (lines.select(*keep, F.posexplode(tokens(column)).alias("_pos", "token"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "token"))


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word, count`` over all lines; partial counts are combined before the shuffle."""
    return (lines.select(F.explode(tokens(column)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def top_words(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words; ties by word."""
    return top_k(counts, k, [F.desc("count"), F.asc("word")])


def stop_tokens(lexicon: DataFrame) -> DataFrame:
    """The distinct stop tokens (``kind = 'stop'``) in column ``token``."""
    return (lexicon.where(F.col("kind") == STOP_KIND)
            .select(trim_control("term").alias("token")).where(F.col("token") != "").distinct())


def flag_stop_tokens(words: DataFrame, stop: DataFrame, column: str = "word") -> DataFrame:
    """Add boolean ``_stop``: the token equals a stop token exactly."""
    marks = stop.select(F.col("token").alias(column), F.lit(True).alias("_stop"))
    return words.join(marks, column, "left").withColumn("_stop", F.coalesce("_stop", F.lit(False)))


def count_words_without_stop(lines: DataFrame, stop: DataFrame,
                             column: str = "value") -> tuple[DataFrame, Observation]:
    """Word counts without stop tokens, and the number left out.

    The count of left-out tokens is observed in the same pass that counts
    the words; it is available from the returned ``Observation`` once the
    counts have been computed.
    """
    flagged = flag_stop_tokens(lines.select(F.explode(tokens(column)).alias("word")), stop)
    seen = Observation("stop_tokens")
    observed = flagged.observe(seen, F.count_if("_stop").alias("dropped"),
                               F.count_if(~F.col("_stop")).alias("kept"))
    counts = (observed.where(~F.col("_stop")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("count")))
    return counts, seen


def stop_tally(lines: DataFrame, stop: DataFrame, column: str = "value") -> DataFrame:
    """One row: token occurrences equal to a stop token, and all others."""
    flagged = flag_stop_tokens(lines.select(F.explode(tokens(column)).alias("word")), stop)
    return flagged.agg(F.count_if("_stop").alias("dropped"), F.count_if(~F.col("_stop")).alias("kept"))


def nonblank(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines holding a character above U+0020, unchanged."""
    return lines.where(is_nonblank(column))


def save_word_counts(counts: DataFrame, base: str, millis: int | None = None) -> str:
    """Write ``(word,count)`` lines into a new folder ``<base>-<millis>``."""
    return write_lines(format_pairs(counts, "word", "count"), timestamped(base, millis))


def word_count_cells_of(counts: DataFrame, version: int | None = None) -> DataFrame:
    """One cell per word: row key the word, ``info:count`` the count as text."""
    return to_cells(counts, "word", "info", {"count": "count"}, version)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "word_lines")


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_tokens(load_table(spark, tables_dir, "lexicon"))


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(word,count)`` lines back as ``word, count``."""
    pattern = r"(?s)^\((.*),([0-9]+)\)$"
    return spark.read.text(folder).select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("count"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every word and save the counts as ``(word,count)`` text lines.

    Returns the counts as read back from the saved lines.
    """
    folder = save_word_counts(count_words(_lines(spark, tables_dir)),
                              os.path.join(run_folder(spark, "word_count"), "counts"))
    return read_word_counts(spark, folder)


def top_words_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent words."""
    return top_words(count_words(_lines(spark, tables_dir)))


def word_count_stop_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts without standalone punctuation tokens, with the left-out tally.

    One pass stores the counts and fills the observation; the tally
    (tokens left out and kept) is then written beside the counts as
    ``tally``.  Returns the stored counts.
    """
    lines, stop = _lines(spark, tables_dir), _stop(spark, tables_dir)
    counts, seen = count_words_without_stop(lines, stop)
    folder = run_folder(spark, "word_count_stop_tokens")
    counts.write.parquet(os.path.join(folder, "counts"))
    # Spark leaves out steps that can't have rows, and what they observe with them.
    tally = stop_tally(lines, stop).first() if spark.read.parquet(os.path.join(folder, "counts")).isEmpty() else seen.get
    spark.createDataFrame([(tally["dropped"], tally["kept"])], "dropped bigint, kept bigint") \
        .write.json(os.path.join(folder, "tally"))
    return spark.read.parquet(os.path.join(folder, "counts"))


def stop_token_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens are stop tokens, and how many are not."""
    return stop_tally(_lines(spark, tables_dir), _stop(spark, tables_dir))


def word_tokens_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with its file, line and position."""
    return word_tokens(_lines(spark, tables_dir), keep=("path", "line_no"))


def nonblank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that are not blank."""
    return nonblank(_lines(spark, tables_dir)).select("path", "line_no", "value")


def whole_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file with its whole content."""
    return lines_to_files(_lines(spark, tables_dir))


def cell_store(spark: SparkSession) -> str:
    """The word-count cell store: ``spark.logweave.cells.path``, else one under the shared folder."""
    return spark.conf.get(CELLS_CONF, None) or os.path.join(checkpoint_root(spark), "cells", "word_counts")


def word_count_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts appended to the cell store as a new version; returns this run's cells."""
    version = int(time.time() * 1000)
    cells = word_count_cells_of(count_words(_lines(spark, tables_dir)), version)
    store = cell_store(spark)
    append_cells(cells, store)
    return read_cells(spark, store).where(F.col("version") == version)


# DuckDB SQL stating the result, over ``word_lines``: one row per token occurrence.
WORD_TOKENS_SQL = r"""
WITH t AS (
  SELECT path, line_no,
         regexp_extract_all(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                            '[^ \t\n\x0B\f\r]+') AS toks
  FROM word_lines
)
SELECT path, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token
FROM t
"""

# DuckDB SQL stating the result: occurrences of every word.
WORD_COUNT_SQL = f"""
WITH t AS ({WORD_TOKENS_SQL})
SELECT token AS word, count(*)::BIGINT AS count FROM t GROUP BY token
"""

# DuckDB SQL stating the result: the three most frequent words.
TOP_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word, count FROM c ORDER BY count DESC, word ASC LIMIT 3
"""

# DuckDB SQL stating the result: the distinct stop tokens of the lexicon.
STOP_TOKENS_SQL = r"""
SELECT DISTINCT regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token
FROM lexicon WHERE kind = 'stop'
  AND regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
"""

# DuckDB SQL stating the result: word counts without stop tokens.
WORD_COUNT_STOP_TOKENS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL}), s AS ({STOP_TOKENS_SQL})
SELECT word, count FROM c WHERE word NOT IN (SELECT token FROM s)
"""

# DuckDB SQL stating the result: stop and other token occurrences.
STOP_TOKEN_TALLY_SQL = f"""
WITH t AS ({WORD_TOKENS_SQL}), s AS ({STOP_TOKENS_SQL})
SELECT count(*) FILTER (WHERE token IN (SELECT token FROM s))::BIGINT AS dropped,
       count(*) FILTER (WHERE token NOT IN (SELECT token FROM s))::BIGINT AS kept
FROM t
"""

# DuckDB SQL stating the result: non-blank lines.
NONBLANK_LINES_SQL = r"""
SELECT path, line_no, value FROM word_lines WHERE regexp_matches(value, '[^\x00-\x20]')
"""

# DuckDB SQL stating the result: one row per file with its content.
WHOLE_FILES_SQL = r"""
SELECT path, string_agg(value, chr(10) ORDER BY line_no) AS content, count(*)::BIGINT AS lines,
       length(string_agg(value, chr(10) ORDER BY line_no))::BIGINT AS chars
FROM word_lines GROUP BY path
"""
