"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing the texts.

Texts count as equal when they are the same after all white space is deleted. A text's
fingerprint is a pair of polynomials over its bytes, modulo two primes. Chunks are hashed
side by side and joined by ``combine``, which shifts the left hash by the right length, so
any split of a text gives the same fingerprint. Rows with equal fingerprints are then
compared with the row that stays, chunk by chunk; a text that differs starts a class of its
own, so a collision never merges different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import beside, packed, sized, stored, without
from eventide.session import read_table

BLANKS = b" \t\n\v\f\r"
# Two primes below 2**31 with a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1220703125)
# Bytes in a chunk: 8-bit bytes times 31-bit powers, summed 4,096 times, stay exact in a double.
CHUNK = 4096
# Characters that the comparison of two texts holds at a time.
COMPARED = 1 << 20

POWERS = np.array([[pow(b, CHUNK - 1 - i, p) for b, p in zip(BASES, PRIMES)] for i in range(CHUNK)],
                  dtype=np.float64)


def combine(left: tuple[int, ...], right: tuple[int, ...], length: int) -> tuple[int, ...]:
    """Fingerprint of two joined texts; ``length`` is the number of bytes of the right one."""
    return tuple((a * pow(b, length, p) + c) % p for a, c, b, p in zip(left, right, BASES, PRIMES))


def fingerprint(data: bytes) -> tuple[int, ...]:
    """Fingerprint of ``data``: all its chunks in one matrix product, then combined in order."""
    padded = np.zeros(-(-len(data) // CHUNK) * CHUNK, dtype=np.uint8)
    padded[len(padded) - len(data):] = np.frombuffer(data, dtype=np.uint8)
    total = (0,) * len(PRIMES)
    for start in range(0, len(padded), CHUNK * 256):  # a megabyte of doubles at a time
        chunks = padded[start:start + CHUNK * 256].reshape(-1, CHUNK).astype(np.float64)
        for hashes in (chunks @ POWERS).astype(np.int64).tolist():
            total = combine(total, tuple(h % p for h, p in zip(hashes, PRIMES)), CHUNK)
    return total


MARKS = "struct<n_chars:bigint,n_bytes:bigint,first:bigint,second:bigint,sha256:string>"


def text_marks(text: pa.Array) -> pa.Array:
    """Length, fingerprint and digest of each text without white space; null counts as empty."""
    out = []
    for value in text.cast(pa.large_binary()):
        data = (value.as_py() or b"").translate(None, BLANKS)
        out.append((len(data), *fingerprint(data), hashlib.sha256(data).hexdigest()))
    n_bytes, first, second, sha = zip(*out) if out else ((), (), (), ())
    chars = pc.fill_null(pc.utf8_length(text), 0).cast(pa.int64())
    return pa.StructArray.from_arrays(
        [chars, *(pa.array(x, pa.int64()) for x in (n_bytes, first, second)), pa.array(sha, pa.string())],
        ["n_chars", "n_bytes", "first", "second", "sha256"])


def pieces(text: str) -> Iterator[str]:
    """The text without white space, in chunks of the length that is compared at a time."""
    held = ""
    for start in range(0, len(text), COMPARED):
        held += text[start:start + COMPARED].translate(dict.fromkeys(BLANKS))
        while len(held) >= COMPARED:
            yield held[:COMPARED]
            held = held[COMPARED:]
    yield held


def same_text(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts are equal without white space, compared chunk by chunk."""
    return pa.array([all(a == b for a, b in zip(pieces(x.as_py() or ""), pieces(y.as_py() or "")))
                     for x, y in zip(left, right)], pa.bool_())


def classes(docs: DataFrame, text: str, key: str, marks) -> tuple[DataFrame, DataFrame, list[str]]:
    """Stored rows of ``docs``, their classes of equal texts, and the columns that join the two."""
    rows = stored(packed(docs, F.arrow_udf(marks, MARKS)(docs[text]).alias("marks"), F.monotonically_increasing_id().alias("number")),
                  "fingerprints").withColumn("variant", F.lit(0))
    group = ["n_bytes", "first", "second", "variant"]
    while True:
        narrow = rows.select("number", "variant", "marks.*", F.col(f"row.`{key}`").alias("key"))
        best = stored(narrow.groupBy(*group).agg(
            F.count("*").alias("group_size"),
            F.min(F.struct(-F.col("n_chars"), F.col("key").isNull(), "key", "number")).alias("keep")), "classes")
        repeated = best.where("group_size > 1")
        text_of = rows.select("number", "marks.n_bytes", "marks.first", "marks.second", "variant",
                              F.col(f"row.`{text}`").alias("text")).join(sized(repeated), group)
        stays = text_of.where("number = keep.number").select(F.col("number").alias("kept"), F.col("text").alias("other"))
        others = text_of.where("number <> keep.number").withColumn("kept", F.col("keep.number"))
        differ = stored(others.join(stays, "kept").where(~F.arrow_udf(same_text, "boolean")("text", "other")).select("number"), "collisions")
        if differ.isEmpty():
            break
        rows = rows.join(differ.withColumn("next", F.lit(1)), "number", "left").withColumn(
            "variant", F.col("variant") + F.coalesce("next", F.lit(0))).drop("next")
    return rows.select("row", "number", "marks", "variant", "marks.n_bytes", "marks.first", "marks.second"), best, group


def copies(docs: DataFrame, text: str = "text", key: str = "doc_id", marks=text_marks) -> DataFrame:
    """Each row of ``docs``, packed as ``row``, with its class of equal texts.

    Adds ``number`` (of the row), ``marks`` (with the digest), ``keep`` (``key`` and
    ``number`` of the row that stays) and ``group_size``. Of a class, the row with the most
    characters stays, then the smallest key (null last), then the first row. An empty table
    gives an empty one.
    """
    rows, best, group = classes(docs, text, key, marks)
    return rows.join(best, group).select("row", "number", "marks", "keep", "group_size")


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each class of equal texts, all columns as they were."""
    rows, best, group = classes(docs, text, key, text_marks)
    # Only numbers and fingerprints are shuffled; the rows stay where they are.
    dropped = stored(rows.join(best.where("group_size > 1"), group).where("number <> keep.number").select("number"), "copies")
    return without(rows, dropped, "number").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, its group's size and the digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return copies(docs).select(*beside(
        ["doc_id"], keep_id=F.col("keep.key"), group_size=F.col("group_size"),
        kept=F.expr("number = keep.number"), text_sha256=F.col("marks.sha256")))
