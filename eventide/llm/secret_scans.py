"""Find secrets in texts: known forms, and strings that look random to character models.

Two Markov models of character pairs, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long run of key characters is reported
when the random model explains it better by more than a calibrated margin. In other runs,
such as a long path that ends in a token, every stretch that looks random is reported.
Everything is built-in column functions; positions come from the lengths of matches and of
the text between them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import beside, drawn, let, packed, stored, thinned
from eventide.session import read_table

# Known forms: kind, pattern, the group whose length counts, and its least length. The first
# starts with a look at one character, which passes over most places faster than five words do.
FORMS = [
    ("assign", r"""(?=[PSTApsta])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# Runs that the models score, and the least length of a random string in them. A run is only
# looked for where one can start, not again at each character of a shorter word.
LEAST = 16
RUN = rf"(?<![\w+/=-])[\w+/=-]{{{LEAST},}}"
# Documents whose words are the labelled sample of ordinary identifiers, at most.
SAMPLE = 2_000
# A secret must score above this share of the ordinary identifiers by the margin. The rest
# leaves room for random strings that hide among the sampled words.
ORDINARY = 0.99
MARGIN = 0.1
# A stretch of a run must be this many times likelier random, and so much ordinary text ends it.
SURE = math.log(1_000_000)
# What a pair with one of the characters +/_=- counts in a stretch: beside a random string they
# must not draw in ordinary parts.
BREAK = -1.0
CODES = 128
# Common words of names in code and of long ordinary words. Samples of identifiers join them.
WORDS = """
abstract access account action address application argument array attribute authentication available background balance
base batch binary buffer build button cache callback category change channel character characteristic class client
collection column command common communication component config connection constant constructor container content
context control convention counter create current custom customer data database default definition delete description
destination development device dictionary directory distribution document domain download driver dynamic element email
empty encoding enterprise entity environment error event example exception execution expression extension external
factory feature field file filter format foundation framework function general generate government group handler header
history identifier image implementation import index information initial input install instance integration interface
international internal invalid iterator javascript key knowledge language library limit listener local location logger
maintenance management manager maximum message method minimum missing module monitor name national network node number
object operation option order organization output package page parameter parent parser password path performance
permission platform policy position previous private process processor product production project property protocol
provider proxy public python query queue random reader record reference register relationship release remote request
resource response responsibility result return route sample schedule schema search security select sequence server
service session setting share singleton size source spark standard start statement static status storage stream string
structure support switch system table target template temporary test text thread timeout token tool transaction
transformation transport type understanding update upload usage user utility valid value variable version view virtual
warning web when width window with worker workflow write
""".split()
JOINS = ["", "_", "-", "/"]
# Matches whose places are summed up together.
BLOCK = 500
# Stands for a character of a known secret where random strings are sought. The patterns added to
# the forms catch what is left of one that overlapped with an earlier form.
BLANK = "\x01"
RESTS = ["", r"|AKIA[A-Z0-9]*\x01", r"|[0-9a-f]{23}\x01|\x01[0-9a-f]+"]
# Weight of a character's own frequency against that of its pairs.
BACKOFF = 20


def hits(text: Column, pattern: str, group: int) -> Column:
    """The leftmost non-overlapping matches with the text before each; the last has no ``hit``."""
    find = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    zipped = lambda hit, value: F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hit.alias("hit"), value.alias("value"))
    return zipped(find(0), find(group)) if group else let(find(0), lambda hit: zipped(hit, hit))


def matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start and end, in characters, of the leftmost non-overlapping matches, and their texts.

    Matches are found first; those whose ``group`` is shorter than ``least`` are dropped then.
    Places are summed up within blocks of matches, then over the blocks, so that the lists that
    grow stay short and time grows with the text.
    """
    none = F.array().cast("array<struct<start:int,end:int,hit:string>>")

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        hit = F.array(F.struct(begin.alias("start"), end.alias("end"), x["hit"].alias("hit")))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(acc["out"], hit)).otherwise(acc["out"]).alias("out"))

    def placed(steps: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda i: F.aggregate(F.slice(steps, i, BLOCK), F.struct(F.lit(0).alias("at"), none.alias("out")), step))
        return let(blocks, shifted)

    def shifted(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda acc, x: F.concat(acc, F.array(F.get(acc, F.size(acc) - 1) + x["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda x, at: F.transform(x["out"], lambda m: F.struct(
            (m["start"] + at).alias("start"), (m["end"] + at).alias("end"), m["hit"].alias("hit")))))

    return F.when(text.rlike(pattern), let(hits(text, pattern, group), placed)).otherwise(none)


def blanked(text: Column) -> Column:
    """``text`` with ``BLANK`` in place of every character of a known form, in one pass for each form."""
    for (_, pattern, group, least), rest in zip(FORMS, RESTS):
        # A form that overlaps with one already blanked has only a rest of itself left.
        form = f"{pattern}{rest}"
        long = lambda x: (F.length(x["value"]) >= least) | x["hit"].startswith(BLANK) | x["hit"].endswith(BLANK) if rest else F.length(x["value"]) >= least
        part = lambda x: F.concat(x["gap"], F.when(long(x), F.repeat(F.lit(BLANK), F.length(x["hit"]))).otherwise(F.coalesce(x["hit"], F.lit(""))))
        text = let(text, lambda t: F.when(t.rlike(form), F.array_join(F.transform(hits(t, form, group), part), "")).otherwise(t))
    return text


def pairs(run: Column) -> Column:
    """Numbers of the character pairs of a run of ASCII characters."""
    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c))
    return let(codes, lambda c: F.zip_with(F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c)), lambda a, b: a * CODES + b))


def score(run: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio of a run's character pairs: above 0, random is likelier."""
    return F.aggregate(pairs(run), F.lit(0.0), lambda a, p: a + F.get(ratios, p), lambda a: a / (F.length(run) - 1))


def stretches(run: Column, ratios: Column, threshold: float) -> Column:
    """Start and end of all parts of a run that look random, however long the rest of it is.

    A stretch begins where the sum of the ratios above ``threshold`` starts to rise by more than
    ``SURE``, and ends at its peak before it falls by as much. It is widened to the next of the
    characters ``+/_=-`` on both sides, since the ends of a random string can look ordinary.
    """
    span = lambda start, end: F.array(F.struct(start.alias("start"), end.alias("end")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    state = lambda at, start, end, total, top, out: F.struct(
        at.alias("at"), start.alias("start"), end.alias("end"), total.alias("total"), top.alias("top"), out.alias("out"))

    def step(a: Column, gain: Column) -> Column:
        at, total, found = a["at"] + 1, a["total"] + gain, a["top"] > SURE
        fresh = lambda out: state(at, at, at, F.lit(0.0), F.lit(0.0), out)
        return F.when(found & (total < a["top"] - SURE), fresh(F.concat(a["out"], span(a["start"], a["end"] + 1)))).when(
            ~found & (total <= 0), fresh(a["out"])).when(
            total > a["top"], state(at, a["start"], at, total, total, a["out"])).otherwise(
            state(at, a["start"], a["end"], total, a["top"], a["out"]))

    parts = F.translate(run, "+_=-", "////")
    parting = lambda p: (p % CODES == ord("/")) | (F.shiftright(p, CODES.bit_length() - 1) == ord("/"))
    gains = F.transform(pairs(parts), lambda p: F.when(parting(p), BREAK).otherwise(F.get(ratios, p) - threshold))
    zero = state(F.lit(0), F.lit(0), F.lit(0), F.lit(0.0), F.lit(0.0), none)
    found = F.aggregate(gains, zero, step, lambda a: F.when(
        a["top"] > SURE, F.concat(a["out"], span(a["start"], a["end"] + 1))).otherwise(a["out"]))

    def widen(out: Column, s: Column) -> Column:
        start = s["start"] - F.length(F.substring_index(F.substring(parts, F.lit(1), s["start"]), "/", -1))
        end = s["end"] + F.length(F.substring_index(F.substring(parts, s["end"] + 1, F.length(parts)), "/", 1))
        last = F.get(out, F.size(out) - 1)
        # Two stretches of one part are one string.
        return F.when(last["end"] > start, F.concat(F.slice(out, 1, F.size(out) - 1), span(last["start"], end))).otherwise(
            F.concat(out, span(start, end)))

    return F.filter(F.aggregate(found, none, widen), lambda s: s["end"] - s["start"] >= LEAST)


def random_spans(text: Column, ratios: Column, threshold: float) -> Column:
    """Start and end of the random strings in a text: whole runs, or stretches of them."""
    def within(m: Column) -> Column:
        whole = F.array(F.struct(m["start"].alias("start"), m["end"].alias("end")))
        some = F.transform(stretches(m["hit"], ratios, threshold), lambda s: F.struct(
            (m["start"] + s["start"]).alias("start"), (m["start"] + s["end"]).alias("end")))
        return F.when(score(m["hit"], ratios) > threshold, whole).otherwise(some)

    return F.flatten(F.transform(matches(text, RUN, 0, 1), within))


def train(samples: DataFrame) -> tuple[Column, float]:
    """Log ratios of all character pairs, and the threshold, from ``samples`` (``run``, ``random``).

    The threshold is set on a fifth of the ordinary samples, which the ratios don't learn from.
    Without ones long enough to be scored, it is the margin itself.
    """
    held = F.pmod(F.xxhash64("run"), F.lit(5)) == 0
    counts = samples.where("length(run) > 1").where(~held | F.col("random")).select("random", F.explode(pairs(F.col("run"))).alias("pair")).groupBy(
        "random", "pair").count().collect()
    seen = {(r["random"], r["pair"]): r["count"] for r in counts}
    used = sorted({p % CODES for _, p in seen} | {p // CODES for _, p in seen})
    table = [0.0] * CODES * CODES
    alone = {k: {b: sum(seen.get((k, a * CODES + b), 0) for a in used) + 0.5 for b in used} for k in (True, False)}
    share = {k: {b: n / sum(by.values()) for b, n in by.items()} for k, by in alone.items()}
    for a in used:
        total = {k: sum(seen.get((k, a * CODES + b), 0) for b in used) for k in (True, False)}
        for b in used:
            p = a * CODES + b
            # A character seldom seen first falls back on how common the second one is.
            likely = {k: (seen.get((k, p), 0) + BACKOFF * share[k][b]) / (total[k] + BACKOFF) for k in (True, False)}
            table[p] = math.log(likely[True] / likely[False])
    ratios = F.expr(f"cast(split('{','.join(f'{x:.4f}' for x in table)}', ',') as array<double>)")
    top = samples.where(held & ~F.col("random") & F.col("run").rlike(f"^{RUN}$")).agg(
        F.percentile_approx(score(F.col("run"), ratios), ORDINARY, 10_000)).first()[0]
    return ratios, max(top or 0.0, 0.0) + MARGIN


def identifiers(spark: SparkSession, number: int = 5_000) -> DataFrame:
    """Made-up ordinary names and paths (``run``), joined from ``WORDS``, and lines of one character."""
    draw = lambda i, n: F.pmod(F.xxhash64("id", i), F.lit(n)).cast("int")
    parts = F.transform(F.sequence(F.lit(1), draw(F.lit(0), 5) + 1), lambda i: F.get(F.array(*map(F.lit, WORDS)), draw(i, len(WORDS))))
    join, case = F.get(F.array(*map(F.lit, JOINS)), draw(F.lit(-1), len(JOINS))), draw(F.lit(-2), 4)
    camel = F.regexp_replace(F.initcap(F.array_join(parts, " ")), " ", "")
    name = F.when(case == 0, camel).when(case == 1, F.upper(F.array_join(parts, "_"))).otherwise(F.call_function("array_join", parts, join))
    ruler = F.repeat(F.substring(F.lit("=-_/+0aAxX"), draw(F.lit(-3), 10) + 1, F.lit(1)), F.lit(LEAST) + draw(F.lit(-4), 60))
    return spark.range(number).select(F.when(draw(F.lit(-5), 20) == 0, ruler).otherwise(name).alias("run"))


def labelled(docs: DataFrame, text: str = "text", key: str = "doc_id", sample: int = SAMPLE) -> DataFrame:
    """Samples to train from: digests in common spellings as random strings, words and names as ordinary ones.

    The words come from at most ``sample`` documents without a known form of secret.
    """
    known = F.coalesce(F.col(text), F.lit("")).rlike("|".join(pattern for _, pattern, _, _ in FORMS))
    plain = drawn(thinned(docs.select(key, text), key, sample).where(~known), key, sample)
    words = plain.select(F.explode(F.split(text, r"[^A-Za-z0-9+/_=-]+")).alias("run")).where("length(run) > 5").distinct()
    words = words.union(identifiers(docs.sparkSession))
    digest = lambda n: F.sha2(F.concat(F.lit(n), F.col("id").cast("string")), 256)
    spellings = [F.substring(digest("a"), 1, 40), F.regexp_replace(F.base64(F.unhex(digest("b"))), "\\s", ""),
                 F.upper(F.conv(F.substring(digest("c"), 1, 15), 16, 36))]
    keys = docs.sparkSession.range(5_000).select(F.explode(F.array(*spellings)).alias("run"))
    return stored(words.withColumn("random", F.lit(False)).union(keys.withColumn("random", F.lit(True))), "samples")


def spans(hits: Column, rank: int, kind: str) -> Column:
    return F.transform(hits, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                m["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, ratios: Column, threshold: float, text: str = "text") -> DataFrame:
    """Each row of ``docs``, packed as ``row``, with ``known`` and ``random``: arrays of spans.

    ``known`` holds spans of the known forms, ``random`` what the models add to them in the
    text outside of these. A span has ``start`` and ``end`` (exclusive, in characters),
    ``rank`` (order of the kinds) and ``kind``. Null counts as an empty text.
    """
    body = F.coalesce(docs[text], F.lit(""))
    kinds = [spans(matches(body, pattern, group, least), rank, kind)
             for rank, (kind, pattern, group, least) in enumerate(FORMS)]
    found = packed(docs, body.alias("body"), F.array_sort(F.concat(*kinds)).alias("known"))
    # Few texts hold a known form, and only these need blanking. As a column of its own, the rest
    # is made once, though the search for runs reads it several times.
    plain = (F.size("known") == 0) & ~F.contains("body", F.lit(BLANK))
    rest = found.select("row", "known", F.when(plain, F.col("body")).otherwise(blanked(F.col("body"))).alias("rest"))
    return rest.select("row", "known", spans(random_spans(F.col("rest"), ratios, threshold), len(FORMS), "random").alias("random"))


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the secrets found in its text: counts of each form, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, *train(labelled(docs)))
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(*beside(
        ["doc_id"], n_assign=number("assign"), n_access=number("access"), n_hex=number("hex"),
        base_sha256=F.sha2(joined(F.col("known")), 256), spans=joined(F.array_sort(F.concat("known", "random"))),
        n_random=F.size("random").cast("bigint")))
