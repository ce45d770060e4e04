"""WARC archives: pages written as records, and records found again in files of any size.

Writing: a page's payload is stored once. Pages with an equal payload become revisit records,
which name the record that holds it.

Reading: a file is split at every ``WARC/1.`` that begins a line, so many tasks can read it.
Such a line can also stand inside a payload. Every place that looks like a record therefore
names its successor, the place where its declared length ends. Only what a chain of successors
from the file's start reaches is a record. Where each record ends right before the next such
place, the chain needs no search: these stretches are links of a shorter chain, which is
followed by pointer jumping.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import packed, sized, stored, without
from eventide.session import read_table, shared_dir

END = "\r\n\r\n"
# What separates the pieces that a file is read in.
MARK = "\nWARC/1."
# Payloads of fewer bytes are stored again rather than referred to.
SHORTEST = 100
# Pages don't tell when they were fetched, and records need a date.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(key: Column) -> Column:
    """A record's name; a null key has a name of its own."""
    return F.coalesce(F.concat(F.lit("<urn:row:"), F.url_encode(key.cast("string")), F.lit(">")), F.lit("<urn:row-without-key>"))


def row_key(name: Column) -> Column:
    """The key, as text, that a record was named after."""
    return F.url_decode(F.nullif(F.regexp_extract(name, r"^<urn:row:([^>]*)>$", 1), F.lit("")))


def header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null. Line breaks in values are escaped."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = UNKNOWN_DATE) -> None:
    """Write one record per row of ``pages`` into archives in the new folder ``path``.

    Of rows with equal payloads of at least 100 bytes, the one with the smallest key (null last)
    holds the payload, and so do repeats of that row; the others refer to it. A null payload is
    empty. An empty table gives a folder without records.
    """
    body = F.coalesce(F.col(f"row.`{payload}`").cast("string"), F.lit(""))
    rows = packed(pages).select("row", F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("size"))
    own = F.struct(F.col(f"row.`{key}`").isNull().alias("missing"), F.col(f"row.`{key}`").alias("key"))
    shared = rows.where(F.col("size") >= SHORTEST).groupBy("digest").agg(
        F.min(own).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(sized(stored(shared, "payloads")), "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != own)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"), header("Content-Length", F.col("size")), F.lit(END))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    record = F.concat(
        F.lit("WARC/1.1"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.col(f"row.`{key}`"))), header("WARC-Target-URI", F.col(f"row.`{url}`")),
        header("WARC-Date", F.lit(date)), header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header("WARC-Refers-To", F.when(revisit, record_id(F.col("first.key")))), header("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        header("Content-Type", F.lit("application/http; msgtype=response")), header("Content-Length", length), F.lit(END),
        http, F.when(revisit, "").otherwise(body))
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def field(name: str) -> Column:
    """A header field of a record's ``head``, or null."""
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def with_head(pieces: DataFrame) -> DataFrame:
    # The blank line that ends the header may be cut by the next piece.
    return pieces.withColumn("head", F.substring_index(F.concat("value", F.lit("\n")), END, 1))


def linked(pieces: DataFrame) -> DataFrame:
    """Where each piece begins, and which place it names as its successor.

    ``at`` is the place of the W of WARC, ``after`` the one where the next piece begins, and
    ``next`` the successor, null for a piece that doesn't read like a record. A stretch, told
    by ``split`` and ``stretch``, is a row of pieces of which each names the next one.
    """
    like_record = F.col("value").rlike(r"^(WARC/1\.)?[0-9]\r\n")
    full = F.col("size") + len(MARK)
    earlier = Window.partitionBy("file", "split").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    rows = with_head(pieces).select(
        "file", "split", "number", F.octet_length("value").cast("bigint").alias("size"),
        F.when(like_record, F.octet_length("head") + 2 * len(END) + field("Content-Length").try_cast("bigint")).alias("length"))
    rows = stored(rows.withColumn("jumps", F.when(F.col("length") == F.col("size") + 1, 0).otherwise(1)).withColumns({
        "before": F.coalesce(F.sum(full).over(earlier), F.lit(0)), "stretch": F.coalesce(F.sum("jumps").over(earlier), F.lit(0))}), "pieces")
    # Every byte of a file belongs to a piece or a mark, so the sizes tell the places.
    upto = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("file", "split").agg(F.sum(full).alias("full")).select(
        "file", "split", F.coalesce(F.sum("full").over(upto), F.lit(0)).alias("base"))
    place = F.col("base") + F.col("before")
    return stored(rows.join(splits, ["file", "split"]).select(
        "file", "split", "stretch", "number", F.when(place == 0, 0).otherwise(place - len(MARK) + 1).alias("at"),
        (place + F.col("size") + 1).alias("after"), (place + F.col("length")).alias("next")), "links")


def reached(starts: DataFrame, steps: DataFrame) -> DataFrame:
    """The places (``file``, ``at``) that chains of ``steps`` (``file``, ``at``, ``next``) from ``starts`` lead to.

    In each round the steps become twice as long, so a chain of n steps takes log n rounds.
    """
    found, known = stored(starts, "reached"), 0
    while (size := found.count()) > known:
        known = size
        further = found.join(steps, ["file", "at"]).select("file", F.col("next").alias("at"))
        found = stored(found.union(further).distinct(), "reached")
        onward = steps.select("file", F.col("at").alias("next"), F.col("next").alias("last"))
        steps = stored(steps.join(onward, ["file", "next"]).select("file", "at", F.col("last").alias("next")), "steps")
    return found


def assembled(pieces: DataFrame) -> DataFrame:
    """The text of every record, given all pieces of all files.

    Most records are one piece and stay where they are. A record with such a mark in its payload
    is put together again; pieces that belong to no record are left out.
    """
    links, stretch = linked(pieces), ["file", "split", "stretch"]
    exits = links.groupBy(*stretch).agg(F.max_by("next", "number").alias("next")).where("next IS NOT NULL")
    exits = stored(exits, "exits")
    places = links.select(*stretch, "at")
    entries = places.where("at = 0").union(places.join(
        sized(exits.select("file", F.col("next").alias("at"))), ["file", "at"]).select(*places.columns)).distinct()
    entries = stored(entries, "entries")
    steps = entries.join(exits, stretch).select("file", "at", "next")
    # A chain only goes forwards, so it enters a stretch once.
    entered = entries.join(reached(entries.where("at = 0").select("file", "at"), stored(steps, "steps")), ["file", "at"])
    entered = stored(entered.select(*stretch, F.col("at").alias("entry")), "entered")

    real = F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)) & F.col("next").isNotNull()
    loose = links.join(sized(entered), stretch, "left").withColumn("real", real).where("NOT real OR next > after")
    head = F.last(F.when(F.col("real"), F.struct("number", "next")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    loose = stored(loose.withColumn("head", head).select(
        "number", "at", F.when(F.col("at") < F.col("head.next"), F.col("head.number")).alias("record")), "loose")
    parts = pieces.join(sized(loose.where("record IS NOT NULL")), "number").groupBy("record").agg(
        F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    joined = parts.select(F.array_join(F.transform("parts", lambda p: p["value"]), MARK).alias("value"))
    return without(pieces, loose.select("number"), "number").select("value").union(joined)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, one row each.

    ``record_type``, ``record_id``, ``target_uri``, ``date`` and ``refers_to`` are header fields, null where missing.
    ``payload`` is the record's content without HTTP headers; a revisit has none. ``payload_bytes`` and
    ``payload_digest`` (bare hexadecimal SHA-256) tell of the whole payload, for a revisit as its headers
    state them. ``intact`` is false where the content found isn't what the header announced.
    """
    files = spark.read.option("lineSep", MARK).text(path)
    pieces = stored(files.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                                 F.monotonically_increasing_id().alias("number")), "archive", compression="zstd")
    length = field("Content-Length").try_cast("bigint")
    rows = with_head(assembled(pieces)).select(
        "head", length.alias("length"), F.substring(F.col("value").cast("binary"), F.octet_length("head") + len(END) + 1, length.cast("int")).alias("block"))
    http = F.when(F.coalesce(field("Content-Type"), F.lit("")).startswith("application/http"), F.substring_index(F.col("block").cast("string"), END, 1))
    rows = rows.withColumn("http", http).withColumn("payload", F.when(F.col("http").isNull(), F.col("block")).otherwise(
        F.substring("block", F.octet_length("http") + len(END) + 1, F.octet_length("block"))))
    announced = F.regexp_extract(field("WARC-Payload-Digest"), "^sha256:([0-9a-f]{64})$", 1)
    revisit = field("WARC-Type") == "revisit"
    found = F.sha2("payload", 256)
    size = F.regexp_extract("http", r"(?im)^Content-Length:[ \t]*([0-9]+)", 1).try_cast("bigint")
    whole = F.octet_length("block") == F.col("length")
    return rows.select(
        field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"), field("WARC-Target-URI").alias("target_uri"),
        field("WARC-Date").alias("date"), field("WARC-Refers-To").alias("refers_to"), F.when(~revisit, F.col("payload").cast("string")).alias("payload"),
        F.when(revisit, size).otherwise(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, announced).otherwise(found).alias("payload_digest"),
        (whole & (revisit | F.coalesce(announced, F.lit("")).isin("") | (announced == found))).alias("intact"))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as found in the archives that it was written to."""
    path = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex[:12]}"
    write_archives(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), path)
    key = lambda name: row_key(F.col(name)).cast("bigint")
    return read_archives(spark, path).select(key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", key("refers_to").alias("refers_to"))
