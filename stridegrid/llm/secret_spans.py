"""Secrets in texts: known forms by pattern, others by how random they look.

Everything runs as built-in column functions. Known forms are assignments, access keys and long
hexadecimal runs. Other candidates are long runs of letters and digits outside of these. For each,
the alphabet is inferred, and three tests ask whether it could be uniformly random: chi-squared over
the symbols, runs above and below the middle of the alphabet, and correlation of neighbours. Since
short runs pass by chance, the accepted p-value is set per encoding and length so that the expected
share of runs that aren't random stays below ``FALSE_SHARE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridegrid.llm.storage import stored
from stridegrid.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"

ENCODINGS = {
    "hex": ("0123456789abcdef", r"^[0-9a-f]+$"),
    "HEX": ("0123456789ABCDEF", r"^[0-9A-F]+$"),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", r"^[A-Z2-7]+=*$"),
    "base36": ("0123456789abcdefghijklmnopqrstuvwxyz", r"^[0-9a-z]+$"),
    "base62": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", r"^[0-9A-Za-z]+$"),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", r"^[A-Za-z0-9+/_-]+=*$"),
}
"""Alphabets from small to large; a run has the first one that holds all its characters."""

FALSE_SHARE = 0.05
STEPS = 20
"""Values of the accepted p-value that are tried, from 1/20 up."""

SHORTEST_VALUE = 6
"""Characters that an assigned value must have."""

KINDS = ["assign", "access", "hex", "random"]


_NONE = "cast(array() as array<struct<start:int,kind:int,end:int,hit:string>>)"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches from left to right with their bounds in characters."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["hit"].alias("hit"))
        spans = F.when(x["hit"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(span)))
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.expr(_NONE).alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), found).otherwise(F.expr(_NONE))


def _tail(z: str) -> str:
    """SQL for the chance that a normal value is at least as far from 0 as ``z`` (error below 1e-6)."""
    t = f"(1 / (1 + 0.3275911 * abs({z}) / sqrt(2D)))"
    poly = f"{t} * (0.254829592 + {t} * (-0.284496736 + {t} * (1.421413741 + {t} * (-1.453152027 + {t} * 1.061405429))))"
    return f"greatest({poly} * exp(-{z} * {z} / 2), 1e-12)"


def randomness(runs: DataFrame) -> DataFrame:
    """Adds ``encoding`` and ``p`` to runs of characters (``hit``).

    ``p`` combines the three tests by Fisher's method: near 0 if the run isn't random, even between 0
    and 1 if it is. Runs without both letters and digits have neither.
    """
    coded = F.col("hit").rlike("[0-9]") & F.col("hit").rlike("[A-Za-z]")
    encoding = F.coalesce(*(F.when(F.col("hit").rlike(rule), F.lit(name)) for name, (_, rule) in ENCODINGS.items()))
    alphabet = F.coalesce(*(F.when(F.col("encoding") == name, F.lit(letters)) for name, (letters, _) in ENCODINGS.items()))
    return (
        runs.withColumn("encoding", F.when(coded, encoding))
        .withColumn("alphabet", alphabet)
        .withColumn("k", F.least(F.length("alphabet"), F.lit(64)).cast("double"))
        .withColumn("ranks", F.expr("transform(filter(split(replace(hit, '=', ''), ''), c -> c <> ''), c -> cast(instr(alphabet, c) as double))"))
        .withColumn("n", F.size("ranks").cast("double"))
        .withColumn("squares", F.expr("aggregate(array_distinct(ranks), 0D, (a, r) -> a + pow(size(filter(ranks, x -> x = r)), 2))"))
        .withColumn("uneven", F.expr("(k / n * squares - n - k + 1) / sqrt(2 * (k - 1) * (1 - 1 / n))"))
        .withColumn("mean", F.expr("aggregate(ranks, 0D, (a, r) -> a + r) / n"))
        .withColumn("spread", F.expr("aggregate(ranks, 0D, (a, r) -> a + (r - mean) * (r - mean))"))
        .withColumn("high", F.expr("cast(size(filter(ranks, r -> r > k / 2)) as double)"))
        .withColumn("next", F.expr("slice(ranks, 2, size(ranks))"))
        .withColumn("turns", F.expr("1 + aggregate(zip_with(ranks, next, (a, b) -> if((a > k / 2) <> (b > k / 2), 1, 0)), 0D, (a, x) -> a + coalesce(x, 0))"))
        .withColumn("expected", F.expr("1 + 2 * high * (n - high) / n"))
        .withColumn("runs", F.expr("coalesce((turns - expected) / sqrt(nullif(greatest((expected - 1) * (expected - 2) / (n - 1), 0), 0)), 9D)"))
        .withColumn("serial", F.expr("coalesce(aggregate(zip_with(ranks, next, (a, b) -> (a - mean) * (b - mean)), 0D, (a, x) -> a + coalesce(x, 0)) / nullif(spread, 0) * sqrt(n), 9D)"))
        .withColumn("x", F.expr(f"-ln({_tail('uneven')}) - ln({_tail('runs')}) - ln({_tail('serial')})"))
        .withColumn("p", F.expr("exp(-x) * (1 + x + x * x / 2)"))
        .select(*runs.columns, "encoding", F.when(F.col("encoding").isNotNull(), F.col("p")).alias("p"))
    )


def discoveries(tested: DataFrame) -> DataFrame:
    """Runs that count as random. Each distinct run must come once, or its copies shift the limit for all.

    Truly random runs have even p-values, so twice the number above one half estimates them all. What
    exceeds their expected number above a limit is false; of each encoding and length class the
    lowest limit is taken that keeps this share small.
    """
    level = F.least(F.floor(F.col("p") * STEPS), F.lit(STEPS - 1)).cast("int")
    tested = tested.where("p is not null").withColumn("size", F.floor(2 * F.log2(F.length("hit")))).withColumn("level", level)
    counts = tested.groupBy("encoding", "size", "level").agg(F.count("*").alias("n"))
    above = F.expr(f"transform(sequence(1, {STEPS - 1}), t -> struct(t, aggregate(filter(counts, c -> c.level >= t), 0D, (a, c) -> a + c.n) as n))")
    limits = (
        counts.groupBy("encoding", "size")
        .agg(F.collect_list(F.struct("level", "n")).alias("counts"))
        .withColumn("above", above)
        .withColumn("random", F.expr(f"2 * aggregate(filter(counts, c -> c.level >= {STEPS // 2}), 0D, (a, c) -> a + c.n)"))
        .withColumn("kept", F.expr(f"filter(above, x -> x.n > 0 and x.n - random * (1 - x.t / {STEPS}D) <= {FALSE_SHARE} * x.n)"))
        .select("encoding", "size", F.array_min(F.col("kept")["t"]).alias("limit"))
    )
    return tested.join(limits, ["encoding", "size"]).where("level >= limit")


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets: ``id``, ``base`` (known forms) and ``spans`` (all), arrays of start, kind, end.

    Sorted by start, then kind; bounds count characters, the end is exclusive. Null and empty texts
    have none. Ids must be unique.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    assigned = F.filter(matches(text, ASSIGN, "assign"), lambda x: F.length(F.regexp_extract(x["hit"], ASSIGN, 2)) >= SHORTEST_VALUE)
    known = F.array_sort(F.concat(assigned, matches(text, ACCESS, "access"), matches(text, HEX, "hex")))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), known.alias("known"), matches(text, CANDIDATE, "random").alias("runs"))
    slim = "transform(known, x -> struct(x.start as start, x.kind as kind, x.end as end))"
    free = "filter(runs, r -> not exists(known, b -> b.start < r.end and r.start < b.end))"
    rows = stored(rows.select("id", F.expr(slim).alias("base"), F.expr(free).alias("runs")), "secret-candidates")
    runs = rows.select("id", F.explode("runs").alias("run")).select("id", "run.start", "run.kind", "run.end", "run.hit")
    random = discoveries(stored(randomness(runs.select("hit").distinct()), "tested-runs")).select("hit")
    more = runs.join(random, "hit").groupBy("id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    return (
        rows.select("id", "base")
        .join(more, "id", "left")
        .select("id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.expr("slice(base, 1, 0)")))).alias("spans"))
    )


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of each span; overlapping spans get one mark or several."""

    def step(acc: Column, x: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(x["start"] - acc["at"], F.lit(0)))
        new = x["end"] > acc["at"]
        out = F.when(new, F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], x["end"]).alias("at"), out.alias("out"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.when(F.size(spans) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)


def _listed(spans: str) -> Column:
    names = ", ".join(f"'{x}'" for x in KINDS)
    return F.expr(f"array_join(transform({spans}, x -> concat(element_at(array({names}), x.kind + 1), ':', x.start, ':', x.end)), ',')")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of each known form of secret in every document, and the places of all secrets."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    count = {f"n_{kind}": F.expr(f"cast(size(filter(base, x -> x.kind = {i})) as long)") for i, kind in enumerate(KINDS[:3])}
    return found.withColumns(count).select("id", *count, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans")).withColumnRenamed("id", "doc_id")
