"""Decoding of message-topic envelopes.

A topic record arrives as Spark's Kafka source shapes it: ``topic``, ``partition``,
``offset``, ``timestamp``, ``key`` and ``value`` bytes and ``headers``. The same functions
work on a batch DataFrame of landed records and on ``spark.readStream.format("kafka")``.

JSON values are decoded with one ``from_json`` against an all-string schema. Spark then
keeps a number's text and a nested object's compact JSON text, so one pass tells apart an
integer, a string holding an integer, and any other form; its corrupt-record column is
set for anything that is not a well-formed JSON object (arrays, scalars, truncated text),
which marks undecodable records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.copies import drop_copies

# Identity of a topic record; redelivered copies share it.
RECORD_ID = ["topic", "partition", "offset"]

_INT_TEXT = r"^-?[0-9]+$"


def once_per_record(df: DataFrame) -> DataFrame:
    """Keep one copy of each redelivered record.

    Records with the same topic, partition and offset are exact copies, so removing
    duplicate rows is the same as keeping one row per record id, and it runs as a hash
    aggregate on the row (a first-value aggregate over the byte columns would need a sort).
    """
    return drop_copies(df, RECORD_ID)


def value_text(col: str = "value") -> Column:
    """Message bytes as UTF-8 text."""
    return F.col(col).cast("string")


def json_string_struct(text: Column, fields: list[str]) -> Column:
    """The listed fields of a JSON object, each read as text (numbers and objects keep their
    JSON text); NULL when the text is anything but exactly one JSON object.

    The text is read as the only element of an array, so that single quotes, trailing text
    and a second object are refused.
    """
    schema = "array<struct<" + ",".join(f"`{f}`:string" for f in fields) + ">>"
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, {"allowSingleQuotes": "false"})
    # The one-element array around it lets the lambda use the parsed text twice.
    return F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 1, found[0]))[0]


def is_json_object(parsed: Column) -> Column:
    """True when the text behind a ``json_string_struct`` result is a complete JSON object."""
    return parsed.isNotNull()


def int_or_null(text_col: str, sql_type: str = "bigint") -> Column:
    """Integer value of a text field holding an integer, else NULL."""
    t = F.col(text_col)
    return F.when(t.rlike(_INT_TEXT), F.expr(f"try_cast(`{text_col}` as {sql_type})"))


def int_form_ok(text_col: str, sql_type: str = "bigint") -> Column:
    """True when the field is absent/null or holds an integer of the given type."""
    t = F.col(text_col)
    return t.isNull() | (t.rlike(_INT_TEXT) & F.expr(f"try_cast(`{text_col}` as {sql_type})").isNotNull())


def last_header(name: str, headers: str = "headers") -> Column:
    """UTF-8 text of the last header with exactly this key, NULL if there is none."""
    hits = F.filter(F.col(headers), lambda h: h["key"] == F.lit(name))
    return F.when(F.size(hits) > 0, F.element_at(hits, -1)["value"].cast("string"))


# Epoch milliseconds of the years 1 to 9999.
EPOCH_MILLIS = (-62135596800000, 253402300799999)

PAGE_VALUE_FIELDS = ["guid", "eventId", "eventTime", "pageId"]


def decode_page_events(envelope: DataFrame, dedupe: bool = True, with_key: bool = False) -> DataFrame:
    """Decode page-event records.

    Returns one row per record (per distinct record when ``dedupe``) with ``ok`` telling
    whether the value decodes: a JSON object whose guid and eventTime, when present, are
    integers or strings holding one. ``rt`` is eventTime (epoch ms) as a UTC timestamp, NULL
    when it lies outside the years 1 to 9999; such a record still decodes.
    With ``with_key`` the key fields (k1, k2) and headers (h1, h2) are decoded too; the
    other jobs leave those columns unread.
    """
    cols = ["topic", "partition", "offset", "timestamp", "value"] + (["key", "headers"] if with_key else [])
    df = envelope.select(*cols)
    df = once_per_record(df) if dedupe else df
    v = df.withColumnRenamed("timestamp", "rec_ts").withColumn("_vt", value_text("value"))
    v = v.withColumn("_j", json_string_struct(F.col("_vt"), PAGE_VALUE_FIELDS))
    v = v.withColumns({
        "_obj": is_json_object(F.col("_j")),
        "_guid": F.col("_j.guid"),
        "_et": F.col("_j.eventTime"),
    })
    v = v.withColumns({
        "ok": F.col("_obj") & int_form_ok("_guid") & int_form_ok("_et"),
        "guid": int_or_null("_guid"),
        "event_id": F.col("_j.eventId"),
        "event_time": int_or_null("_et"),
        "page_id": F.col("_j.pageId"),
    })
    if with_key:
        v = v.withColumn("_kj", json_string_struct(value_text("key"), ["k1", "k2"]))
        v = v.withColumn("_k", F.when(is_json_object(F.col("_kj")), F.col("_kj")))
        v = v.withColumns({
            "k1": F.when(F.col("_k.k1").rlike(_INT_TEXT), F.expr("try_cast(`_k`.`k1` as int)")),
            "k2": F.when(F.col("_k.k2").rlike(_INT_TEXT), F.expr("try_cast(`_k`.`k2` as int)")),
            "h1": last_header("h1"),
            "h2": last_header("h2"),
        }).drop("_kj", "_k")
    v = v.withColumn("rt", F.when(F.col("event_time").between(*EPOCH_MILLIS), F.timestamp_millis(F.col("event_time"))))
    return v.drop("_vt", "_obj", "_j", "_guid", "_et")


PAGE_COLUMNS = ["partition", "offset", "guid", "event_id", "event_time", "page_id",
                "k1", "k2", "rec_ts", "rt", "h1", "h2"]


def page_events(envelope: DataFrame, require_time: bool = False, with_key: bool = False) -> DataFrame:
    """Decoded page events that pass the value checks (optionally with non-NULL event time)."""
    d = decode_page_events(envelope, with_key=with_key).where("ok")
    if require_time:
        d = d.where(F.col("rt").isNotNull())
    return d


def page_quarantine(envelope: DataFrame) -> DataFrame:
    """Records whose value does not decode, with partition, offset and the raw value."""
    return (decode_page_events(envelope).where(~F.col("ok"))
            .select("topic", "partition", "offset", "value"))


PERSON_FIELDS = ["id", "name", "nick", "age", "gender"]


def decode_person_msgs(envelope: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decode person records: JSON object with id, name, nick, age, gender.

    ``ok`` holds when the value is a JSON object whose id (BIGINT) and age (INT) are absent,
    null, integers or strings holding one. A name sent as an object keeps its JSON text.
    """
    df = envelope.select("topic", "partition", "offset", "timestamp", "value")
    df = once_per_record(df) if dedupe else df
    v = df.select("topic", "partition", "offset", F.col("timestamp").alias("record_ts"),
                  value_text("value").alias("_vt"))
    v = v.withColumn("_j", json_string_struct(F.col("_vt"), PERSON_FIELDS))
    v = v.withColumn("_obj", is_json_object(F.col("_j")))
    v = v.withColumns({"_id": F.col("_j.id"), "_age": F.col("_j.age")})
    v = v.withColumns({
        "ok": F.col("_obj") & int_form_ok("_id") & int_form_ok("_age", "int"),
        "id": int_or_null("_id"),
        "name": F.col("_j.name"),
        "nick": F.col("_j.nick"),
        "age": int_or_null("_age", "int"),
        "gender": F.col("_j.gender"),
    })
    return v.drop("_obj", "_j", "_id", "_age")


def person_msgs(envelope: DataFrame, keep_text: bool = False) -> DataFrame:
    """Person records that decode."""
    d = decode_person_msgs(envelope).where("ok").drop("ok")
    return d if keep_text else d.drop("_vt")
