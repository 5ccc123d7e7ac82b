"""Finding credentials in texts, by rules and by how random a string looks.

Three rules find the usual forms. Beyond them, two character Markov models, one
of random strings and one of ordinary words, score every long unbroken string;
its log-likelihood ratio decides. Both models are counted from strings that the
rules have labelled. All work is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.graph import by_id
from shortfall.session import stage_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
LEAST_LENGTH = 20  # characters of a string that is judged by its look
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}"
SYMBOLS = 95  # printable ASCII
SAMPLE = 5000  # strings of each label that the models are counted from
LEAST_RATIO = 12.0  # natural logarithm: random must be about 160,000 times as likely
SPAN = "array<struct<start:int,place:int,kind:string,end:int,value:string>>"


def _spans(matches: Column, gaps: Column, place: int, kind: str) -> Column:
    """Positions of matches, from the texts between them; in code points, the end exclusive."""
    step = lambda acc, i: F.struct(
        F.concat(acc.spans, F.array(F.struct(
            (acc.at + F.length(gaps[i])).cast("int").alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"),
            (acc.at + F.length(gaps[i]) + F.length(matches[i])).cast("int").alias("end"), matches[i].alias("value"),
        ))).alias("spans"),
        (acc.at + F.length(gaps[i]) + F.length(matches[i])).cast("int").alias("at"),
    )
    start = F.struct(F.array().cast(SPAN).alias("spans"), F.lit(0).alias("at"))
    return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), start, step, lambda acc: acc.spans)


def scan(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``base, long``: spans of the rules, and of all long unbroken strings. A null text has none."""
    text, none = F.col("text"), F.array().cast(SPAN)
    patterns = KINDS | {"random": CANDIDATE}
    found = docs.select(key, F.coalesce("text", F.lit("")).alias("text")).select(
        key, "text", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items())
    )
    cut = found.select(key, *patterns, F.when(F.size("assign") > 0, F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))).alias("values"),
                       *(F.when(F.size(k) > 0, F.split(text, p, -1)).alias(f"{k}_gaps") for k, p in patterns.items()))
    spans = {k: F.when(F.size(k) > 0, _spans(F.col(k), F.col(f"{k}_gaps"), i, k)).otherwise(none) for i, k in enumerate(patterns)}
    assigned = F.when(F.size("assign") > 0, F.filter(F.transform(spans["assign"], lambda s, i: s.withField("value", F.col("values")[i])), lambda s: F.length(s.value) >= 8)).otherwise(none)
    return cut.select(key, F.array_sort(F.concat(assigned, spans["access"], spans["hex"])).alias("base"), spans["random"].alias("long"))


def _codes(value: Column) -> Column:
    """Places of a string's letters among printable ASCII characters."""
    return F.transform(F.split(value, ""), lambda c: F.least(F.greatest(F.ascii(c) - 32, F.lit(0)), F.lit(SYMBOLS - 1)))


def fit(scanned: DataFrame, docs: DataFrame) -> list[float]:
    """Log ratio of every letter pair, random over ordinary, from at most ``SAMPLE`` strings and ``SAMPLE`` texts.

    Random: what the rules found, copies once. Ordinary: other words, too short to be in
    question. Half of the random model is the even spread over letters and digits,
    so strings in other alphabets than the samples' count as random too.
    """
    secret = scanned.where(F.size("base") > 0).select(F.explode("base.value").alias("value")).distinct().orderBy(F.xxhash64("value")).limit(SAMPLE)
    share = F.lit(2 * SAMPLE / max(docs.count(), 1))  # so that no more than a few rows are ordered
    some = docs.select("doc_id", "text").where((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)) & F.col("text").isNotNull())
    plain = some.orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
    words = plain.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("value")).where(~F.col("value").rlike("|".join(f"(?:{p})" for p in (*KINDS.values(), CANDIDATE))))
    pairs = lambda df: {
        r.p: r["count"]
        for r in df.select(_codes(F.col("value")).alias("c"))
        .select(F.explode(F.transform(F.slice("c", 2, F.greatest(F.size("c") - 1, F.lit(0))), lambda x, i: F.col("c")[i] * SYMBOLS + x)).alias("p"))
        .groupBy("p").count().collect()
    }
    usual = [c - 32 for c in range(128) if chr(c).isalnum()]

    def letters(counts: dict[int, int]) -> list[float]:
        total = sum(counts.values()) + SYMBOLS / 2
        return [(sum(counts.get(a * SYMBOLS + b, 0) for a in range(SYMBOLS)) + 0.5) / total for b in range(SYMBOLS)]

    def chances(counts: dict[int, int], prior: list[float]) -> list[list[float]]:
        out = []
        for a in range(SYMBOLS):
            row = [counts.get(a * SYMBOLS + b, 0) for b in range(SYMBOLS)]
            out.append([(n + 10 * p) / (sum(row) + 10) for n, p in zip(row, prior)])
        return out

    even = [1 / SYMBOLS] * SYMBOLS
    spread = [0.9 / len(usual) * (b in usual) + 0.1 / SYMBOLS for b in range(SYMBOLS)]
    usual_pairs = pairs(words)
    random, ordinary = chances(pairs(secret), even), chances(usual_pairs, letters(usual_pairs))
    return [math.log((random[a][b] + spread[b]) / 2 / ordinary[a][b]) for a in range(SYMBOLS) for b in range(SYMBOLS)]


def _pieces(span: Column) -> Column:
    """What the rules' spans (``base``) leave of a long string, in pieces that are still long enough."""
    rules = F.filter("base", lambda b: (b.start < span.end) & (span.start < b.end))
    piece = lambda start, end: F.array(F.struct(
        start.alias("start"), span.place.alias("place"), span.kind.alias("kind"), end.alias("end"), F.substr(span.value, start - span.start + 1, end - start).alias("value"),
    ))
    upto = lambda acc, end: F.when(end - acc.at >= LEAST_LENGTH, F.concat(acc.pieces, piece(acc.at, end))).otherwise(acc.pieces)
    step = lambda acc, b: F.struct(upto(acc, b.start).alias("pieces"), F.greatest(acc.at, b.end).alias("at"))
    start = F.struct(F.array().cast(SPAN).alias("pieces"), span.start.alias("at"))
    return F.aggregate(rules, start, step, lambda acc: upto(acc, span.end))


def find_secrets(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``base, spans`` of every row: the rules' spans, and all spans in order of start.

    A span has ``start, kind, end`` and ``value``. Of a long string that touches a
    rule's span, the rest is judged by itself. No documents, no rows; with no labelled
    strings the random model is an even spread. Each row is judged where it is, so
    repeated rows and rows without an id get the same spans as any other.
    """
    scanned = stage_table(scan(docs, key), "scan")
    ratios = F.split(F.lit(",".join(map(str, fit(scanned, docs)))), ",").cast("array<double>")
    score = lambda codes: F.aggregate(F.sequence(F.lit(1), F.size(codes) - 1), F.lit(0.0), lambda acc, i: acc + ratios[codes[i - 1] * SYMBOLS + codes[i]])
    coded = F.transform(F.flatten(F.transform("long", _pieces)), lambda s: F.struct(s.alias("span"), _codes(s.value).alias("codes")))
    random = F.transform(F.filter(coded, lambda x: score(x.codes) >= LEAST_RATIO), lambda x: x.span)
    # written, so that no later filter scores the strings again
    return stage_table(scanned.select(key, "base", F.array_sort(F.concat("base", random)).alias("spans")), "spans")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Spans are joined by the text's digest, so ids may repeat or be null.
    """
    keyed, text = docs.withColumn("_digest", F.sha2("text", 256)), F.col("text")
    places = F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))).alias("_spans")
    found = find_secrets(keyed, "_digest").where(F.size("spans") > 0).select("_digest", places)
    found = stage_table(found.dropDuplicates(["_digest"]), "secrets")
    step = lambda acc, s: F.struct(
        F.when(s.start >= acc.at, F.concat(acc.done, F.substr(text, acc.at + 1, s.start - acc.at), F.lit(mark))).otherwise(acc.done).alias("done"),
        F.greatest(acc.at, s.end).alias("at"),
    )
    clean = F.aggregate("_spans", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")), step, lambda acc: F.concat(acc.done, F.substr(text, acc.at + 1)))
    joined = by_id(keyed, found, "_digest", "left", 20 * found.count())
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(clean)).select(*docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: counts by rule, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))
