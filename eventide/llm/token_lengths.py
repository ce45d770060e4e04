"""Token counts of a corpus from an exact histogram of encoded lengths.

Documents are encoded once and aggregated by their number of tokens. Suffix sums over the
histogram then answer, for every context limit, how many documents and tokens there are,
how many tokens remain when longer documents are cut, and where each quantile lies.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.session import read_table

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space runs from this length on are encoded by themselves: the splitting pattern can't hold them.
LONG_SPACE = re.compile(r"\s{4096,}")
# Lengths in one block of the suffix sums.
BLOCK = 1024

_encodings: dict[bytes, tiktoken.Encoding] = {}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once in each Python process."""
    if ranks not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        _encodings[ranks] = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                                              mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})
    return _encodings[ranks]


def n_tokens(enc: tiktoken.Encoding, text: str) -> int:
    """Number of tokens of a whole text.

    A long run of white space is one piece up to its last character, which may belong to
    the next word; at the end of the text the whole run is one piece.
    """
    total, at = 0, 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(enc.encode_ordinary(text[at:run.start()]))
        total += len(enc._encode_single_piece(text[run.start():end]))
        at = end
    return total + len(enc.encode_ordinary(text[at:]))


def token_counter(spark: SparkSession, path: str) -> Callable:
    """A function from a text column to its number of tokens; null counts as empty.

    The rank file is read here and sent to the executors once.
    """
    with open(path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def count(texts: pa.Array) -> pa.Array:
        enc = encoding(ranks.value)
        return pa.array([n_tokens(enc, t.as_py() or "") for t in texts], pa.int64())

    return F.arrow_udf(count, "bigint")


def length_histogram(docs: DataFrame, length) -> DataFrame:
    """One row for each encoded length that occurs, with sums over it and all longer ones.

    Columns: ``length``, ``docs``, ``tokens``; ``docs_from`` and ``tokens_from`` (documents at
    least so long); ``tokens_cut`` (all tokens left when documents are cut at this length);
    ``share_to`` (documents at most so long). An empty table gives an empty histogram. The sums run in blocks of lengths, so no task gets them all.
    """
    counts = stored(docs.select(length.alias("length")).groupBy("length").agg(F.count("*").alias("docs")), "lengths")
    rows = counts.select("length", "docs", (F.col("length") * F.col("docs")).alias("tokens"),
                         F.floor(F.col("length") / BLOCK).alias("block"))
    blocks = rows.groupBy("block").agg(F.sum("docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    down = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    later = blocks.select("block", *(F.coalesce(F.sum(f"block_{c}").over(down), F.lit(0)).alias(f"later_{c}") for c in ("docs", "tokens")))
    inside = Window.partitionBy("block").orderBy(F.desc("length"))
    total = counts.agg(F.sum("docs").alias("all_docs"), F.sum(F.col("length") * F.col("docs")).alias("all_tokens"))
    sums = rows.join(later, "block").join(F.broadcast(total)).select(
        "length", "docs", "tokens", "all_docs", "all_tokens",
        *((F.col(f"later_{c}") + F.sum(c).over(inside)).alias(f"{c}_from") for c in ("docs", "tokens")))
    return sums.select("length", "docs", "tokens", "docs_from", "tokens_from",
                       (F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("docs_from")).alias("tokens_cut"),
                       (1 - (F.col("docs_from") - F.col("docs")) / F.col("all_docs")).alias("share_to"))


def tokens_at_limits(histogram: DataFrame, limits: DataFrame) -> DataFrame:
    """For each context limit in ``limits`` (``limit``): documents over it and tokens left after cutting.

    The next longer length answers: between two lengths, the sums of longer documents don't
    change. A limit beyond all lengths cuts nothing.
    """
    total = histogram.agg(F.sum("tokens").alias("all_tokens"))
    longer = limits.distinct().join(histogram, F.col("length") > F.col("limit"), "left").groupBy("limit").agg(
        F.min_by(F.struct("docs_from", "tokens_from"), "length").alias("next"))
    over = F.coalesce("next.docs_from", F.lit(0))
    return longer.join(F.broadcast(total)).select("limit", over.alias("docs_over"), (
        F.coalesce("all_tokens", F.lit(0)) - F.coalesce("next.tokens_from", F.lit(0)) + over * F.col("limit")).alias("tokens_left"))


def quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed; null without documents."""
    return histogram.where(F.col("share_to") >= share - 1e-12).agg(F.min("length")).first()[0]


def document_token_lengths(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The length histogram of all documents; ``tokenizers`` is the folder of the vocabulary files."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    return length_histogram(docs, token_counter(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))("text"))
