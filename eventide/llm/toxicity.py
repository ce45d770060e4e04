"""Score texts for toxicity by which of two compression dictionaries shortens them more.

One zstandard dictionary is made from what sets toxic training text apart, one from the
commonest words of ordinary training text. Each word of a
text, with the blanks around it, is a window that is compressed with both; its advantage is
the number of bytes the toxic dictionary saves. Training documents then calibrate how much
the number of windows at each advantage says.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import SPACE, beside, drawn, packed, stored
from eventide.session import read_table

# Labelled documents to learn from, at most.
SAMPLE = 20_000
# Words in the toxic and in the ordinary dictionary, and the fewest training documents a toxic one occurs in.
TOXIC_WORDS = 150
ORDINARY_WORDS = 1_800
SEEN = 5
# Advantages, in bytes, that calibration tells apart.
ADVANTAGES = 12
# Weight of the penalty that keeps the calibration's coefficients small.
RIDGE = 0.1
# Opens both dictionaries and ends each window, so that both pay alike for one match. Without
# it a short word is not looked up: no match starts in the last eight bytes of a window.
CARRIER = "0123456789-0123456789"
# Windows whose advantage a task remembers.
REMEMBERED = 500_000


def telling(rows: list[tuple[str, int, int]], toxic: int, ordinary: int) -> list[str]:
    """Words that set toxic documents apart, the most telling last.

    ``rows`` has each word with the number of toxic and of ordinary documents it occurs in.
    """
    weights = sorted((math.sqrt(a) * math.log((a + 0.5) / (toxic + 1) * (ordinary + 1) / (b + 0.5)), word) for word, a, b in rows)
    return [word for weight, word in weights[-TOXIC_WORDS:] if weight > 0]


class Windows:
    """Advantages of the toxic dictionary over windows of text."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        params = zstandard.ZstdCompressionParameters(
            window_log=14, hash_log=12, chain_log=12, search_log=4, min_match=5, target_length=32,
            strategy=zstandard.STRATEGY_LAZY, write_content_size=0, write_checksum=0, write_dict_id=0)
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(compression_params=params, dict_data=zstandard.ZstdCompressionDict(
            " ".join([CARRIER, *words, ""]).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for words in (toxic, ordinary))
        self.known: dict[str, int] = {}

    def advantage(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            data = f" {word} {CARRIER}".encode()
            found = len(self.ordinary.compress(data)) - len(self.toxic.compress(data))
            self.known[word] = found
        return found

    def counts(self, text: str) -> list[int]:
        """Number of windows with an advantage of 0 (or less), 1, 2, ... bytes; the last is for that and more."""
        found = [self.advantage(w) for w in text.lower().split()]
        return np.bincount(np.clip(np.array(found, dtype=np.int64), 0, ADVANTAGES), minlength=ADVANTAGES + 1).tolist()


def window_counts(text: Column, toxic: list[str], ordinary: list[str]) -> Column:
    """Array of window counts for each advantage over the whole text; null counts as empty."""
    held: list[Windows] = []  # built in the task, once for each Python worker

    def counts(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(Windows(toxic, ordinary))
        return pa.array([held[0].counts(t.as_py() or "") for t in texts], pa.list_(pa.int64()))

    return F.arrow_udf(counts, "array<bigint>")(text)


def calibrate(counts: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Coefficients of a logistic regression on the square roots of window counts; the last is the constant."""
    x = np.column_stack([np.sqrt(counts), np.ones(len(counts))])
    w, penalty = np.zeros(x.shape[1]), np.diag([RIDGE] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ w)
    return w.tolist()


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", sample: int = SAMPLE) -> dict:
    """Dictionaries and calibration from at most ``sample`` documents with a label in ``labels.toxic``.

    Without any labelled document every text scores one half.
    """
    known = drawn(labels.where("toxic is not null").select(key, "toxic").dropDuplicates([key]), key, sample)
    rows = stored(docs.select(key, F.col(text).alias("text")).join(F.broadcast(known), key).select("toxic", "text"), "labelled")
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    words = F.array_distinct(F.array_remove(F.split(F.lower("text"), SPACE + "+"), ""))
    seen = rows.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b"))
    a, b = n.get(1, 0), n.get(0, 0)
    leading = seen.where(F.col("a") >= SEEN).orderBy(F.desc(F.sqrt("a") * F.log((F.col("a") + 0.5) / (F.col("b") + 0.5))), "word")
    common = seen.where("b > 0").orderBy(F.desc("b"), "word").limit(ORDINARY_WORDS).collect()
    model = {"toxic": telling([tuple(r) for r in leading.limit(10 * TOXIC_WORDS).collect()], a, b),
             "ordinary": [r["word"] for r in reversed(common)]}
    found = rows.select("toxic", window_counts(F.col("text"), **model).alias("counts")).collect()
    counts = np.array([r["counts"] for r in found], dtype=float).reshape(-1, ADVANTAGES + 1)
    return model | {"weights": calibrate(counts, np.array([r["toxic"] for r in found], dtype=float))}


def toxicity(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Each row of ``docs``, packed as ``row``, with ``score`` (0 to 1) and the ``windows`` counted for it.

    Only the text counts; null and empty texts score like a text without windows.
    """
    rows = packed(docs, window_counts(docs[text], model["toxic"], model["ordinary"]).alias("windows"))
    *weights, constant = model["weights"]
    total = sum((F.sqrt(F.get("windows", F.lit(i))) * w for i, w in enumerate(weights)), F.lit(constant))
    return rows.withColumn("score", 1 / (1 + F.exp(-total)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score, learned without the fifth of documents held out."""
    held = lambda key: F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held("doc_id")))
    return toxicity(docs, model).select(*beside(
        ["doc_id"], held_out=held("row.doc_id"), score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")))
