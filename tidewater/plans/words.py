"""Word-count jobs over the ``word_lines`` table (lines of a folder of text files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import words as W
from tidewater.sources.tables import read_table

# DuckDB query stating the expected rows of the batch word count: Java single-space splitting, then a count.
WORD_COUNT_SQL = """
WITH tok AS (
  SELECT unnest(CASE WHEN value = '' THEN [''::VARCHAR]
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM word_lines)
SELECT word, count(*)::BIGINT AS cnt FROM tok GROUP BY word
"""

TOKENIZE_LINES_SQL = """
WITH t AS (
  SELECT line_id,
         CASE WHEN value = '' THEN [''::VARCHAR]
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM word_lines)
SELECT line_id, i::INTEGER AS pos, toks[i] AS word
FROM t, range(1, len(toks) + 1) r(i)
"""

WORD_TOP_K_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT row_number() OVER (ORDER BY cnt DESC, encode(word) ASC)::INTEGER AS rank, word, cnt
FROM c ORDER BY cnt DESC, encode(word) ASC LIMIT 100
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH t AS ({TOKENIZE_LINES_SQL})
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt
FROM t
"""

TEXT_LINES_SQL = "SELECT file, line_no, value FROM word_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct token with its number of occurrences over all lines."""
    return W.word_count(_lines(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: its line, 1-based position and text."""
    return W.tokenize(_lines(spark, data_dir), keep=("line_id",))


def word_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with their counts, ranked."""
    return W.top_k_words(W.word_count(_lines(spark, data_dir)), k)


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token occurrence in line order, its word's total so far (batch form)."""
    lines = _lines(spark, data_dir)
    span = lines.select("line_id")
    tokens = W.tokenize(lines, keep=("line_id",))
    return W.running_word_count(tokens, span=span).select("line_id", "pos", "word", "cnt")


def approx_word_heavy_hitters(spark: SparkSession, data_dir: str, phi: float = 0.001,
                              eps: float = 0.0001) -> DataFrame:
    """Words with at least ``phi`` of all tokens, from bounded-memory summaries."""
    return W.heavy_hitters(W.tokenize(_lines(spark, data_dir)), phi, eps)


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the folder as ``(file, line_no, value)``, unchanged."""
    return _lines(spark, data_dir).select("file", "line_no", F.col("value"))
