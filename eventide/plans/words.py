"""Word counts over document text, tokenised like a whitespace split of each line.

Lines are the pieces of a text between line feeds. A line splits at runs of ASCII white
space; empty tokens are dropped except that an empty line, or a line that starts with
white space and has other characters, yields one empty-string word. Counting is a single
aggregation with map-side partial counts, so frequent words never gather in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import read_table

_WS = "[ \\t\\n\\u000B\\f\\r]"


def line_words(line: Column) -> Column:
    """Words of one line (see module docstring)."""
    tokens = F.filter(F.split(line, _WS + "+", -1), lambda t: t != F.lit(""))
    leading_empty = (line == F.lit("")) | (line.rlike("^" + _WS) & line.rlike("[^ \\t\\n\\u000B\\f\\r]"))
    return F.when(leading_empty, F.concat(F.array(F.lit("")), tokens)).otherwise(tokens)


def words_of(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word occurrence (column ``word``) over all lines of all texts."""
    lines = texts.select(F.explode(F.split(F.col(text_col), "\n", -1)).alias("line"))
    return lines.select(F.explode(line_words(F.col("line"))).alias("word"))


def word_counts(words: DataFrame) -> DataFrame:
    """Occurrences per word (works on a stream in update mode, one update per word and batch)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word's total count over all document lines."""
    return word_counts(words_of(read_table(spark, data_dir, "documents").select("text")))


class TextWords:
    """Table function: the words of one text, with their number and the first line that holds them."""

    def eval(self, text: str | None) -> Iterator[tuple[str, int, int]]:
        found: dict[str, list[int]] = {}
        for number, line in enumerate([] if text is None else text.split("\n"), 1):
            pieces = re.split(_WS + "+", line)
            words = [p for p in pieces if p]
            # White space before the first word, or an empty line, counts as an empty word.
            if line == "" or (words and pieces[0] == ""):
                words.append("")
            for word in words:
                found.setdefault(word, [0, number])[0] += 1
        for word, (count, first) in found.items():
            yield word, count, first


def document_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in which each word occurs, how often, and in which line first.

    Words are counted within each text, and ``doc_id`` is unique, so nothing is shuffled.
    """
    spark.udtf.register("text_words", F.udtf(TextWords, returnType="word string, cnt bigint, first_line bigint", useArrow=True))
    return spark.sql("SELECT w.word, d.doc_id, w.cnt, w.first_line FROM {docs} d, LATERAL text_words(d.text) w",
                     docs=read_table(spark, data_dir, "documents").select("doc_id", "text"))


# Reference SQL (DuckDB dialect): the same tokenisation with list functions.
WORD_RUNNING_COUNT_SQL = r"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
t AS (
  SELECT CASE WHEN line = '' OR (regexp_matches(line, '^[ \t\n\x0B\f\r]') AND regexp_matches(line, '[^ \t\n\x0B\f\r]'))
              THEN list_prepend('', list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> ''))
              ELSE list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') END AS ws
  FROM l)
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest(ws) AS w FROM t) GROUP BY w
"""

DOCUMENT_WORD_INDEX_SQL = r"""
WITH l AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS n FROM documents),
t AS (
  SELECT doc_id, n, unnest(list_concat(
           CASE WHEN line = '' OR (regexp_matches(line, '^[ \t\n\x0B\f\r]') AND regexp_matches(line, '[^ \t\n\x0B\f\r]')) THEN [''] ELSE [] END,
           list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> ''))) AS word
  FROM l)
SELECT word, doc_id, count(*) AS cnt, min(n) AS first_line FROM t GROUP BY 1, 2
"""
