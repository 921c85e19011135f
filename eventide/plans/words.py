"""Word counts over text lines.

A line is lower-cased (Unicode rules, locale-independent), trailing spaces
are removed, and it is split on every single space character: punctuation
and tabs stay inside words, and two spaces in a row give an empty word.  An
empty line is one empty word; a line of spaces only gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import global_position
from eventide.operators.sketches import heavy_hitters
from eventide.plans.inputs import raw

HEAVY_SHARE = 0.001
HEAVY_ERROR = 0.0001
WALL_CLOCK_WINDOW = "10 seconds"


def word_list(sentence: Column) -> Column:
    """The words of a line as an array (null for lines that give no word)."""
    trimmed = F.rtrim(F.lower(sentence))
    gives_words = (sentence == F.lit("")) | (trimmed != F.lit(""))
    return F.when(gives_words, F.split(trimmed, " ", -1))


def tokenize(lines: DataFrame, text: str = "sentence", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence, with its 1-based position in the line."""
    keep = keep if keep is not None else ["doc_id"]
    return lines.select(*keep, F.posexplode(word_list(F.col(text))).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), "word")


def count_words(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokenize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word occurrence of every line with its position."""
    return tokenize(raw(spark, base_dir, "sentences"))


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return count_words(tokenize(raw(spark, base_dir, "sentences"), keep=[]))


def repeated_words(counts: DataFrame) -> DataFrame:
    """Words seen more than once, positioned by count (highest first), then word."""
    repeated = counts.where(F.col("count") > 1)
    ranked = global_position(repeated, [F.desc("count"), F.asc("word")])
    return ranked.withColumn("position", F.col("position").cast("int"))


def word_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words seen more than once, with their position by count then word."""
    return repeated_words(word_counts(spark, base_dir)).select("word", "count", "position")


def report_lines(ranked: DataFrame) -> DataFrame:
    """'word: count' report lines with their position."""
    return ranked.select("position", F.format_string("%s: %d", "word", "count").alias("line"))


def approx_heavy_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words holding at least 0.1 % of all occurrences, with estimated counts.

    A count may be too high by 0.01 % of all occurrences; memory is bounded
    whatever the vocabulary.
    """
    words = tokenize(raw(spark, base_dir, "sentences"), keep=[])
    return heavy_hitters(words, "word", HEAVY_SHARE, HEAVY_ERROR).select("word", F.col("count").alias("count_estimate"))


def words_per_wall_clock_window(lines: DataFrame, ingest_ts: Column | None = None) -> DataFrame:
    """Word counts per 10-second window of the time each line was ingested."""
    ts = ingest_ts if ingest_ts is not None else F.current_timestamp()
    words = tokenize(lines.withColumn("ingest_ts", ts), keep=["ingest_ts"])
    return (words.groupBy(F.window("ingest_ts", WALL_CLOCK_WINDOW).alias("w"), "word")
                 .agg(F.count(F.lit(1)).alias("count"))
                 .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "word", "count"))


def processing_time_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return words_per_wall_clock_window(raw(spark, base_dir, "sentences"))


_W = """w AS (
  SELECT doc_id, CAST(generate_subscripts(string_split(rtrim(lower(sentence), ' '), ' '), 1) AS INTEGER) AS position,
         unnest(string_split(rtrim(lower(sentence), ' '), ' ')) AS word
  FROM sentences WHERE sentence = '' OR rtrim(sentence, ' ') <> '')"""

TOKENIZE_WORDS_SQL = f"WITH {_W} SELECT doc_id, position, word FROM w"
WORD_COUNTS_SQL = f"WITH {_W} SELECT word, count(*) AS count FROM w GROUP BY word"
WORD_FREQUENCY_JOB_SQL = f"""WITH {_W}, c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position
FROM c WHERE count > 1"""
APPROX_HEAVY_WORDS_SQL = f"""WITH {_W}, c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT word, count AS count_estimate FROM c WHERE count >= 0.001 * (SELECT sum(count) FROM c)"""
