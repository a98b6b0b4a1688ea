"""Personal data in texts: fixed forms, plus identifiers found by bootstrapped contexts.

E-mail addresses, IP addresses, card and phone numbers have forms of their own.  They are
the seeds that find further identifiers: the two words before a seed are a pattern, and
patterns and the identifiers behind them form a graph.  In each turn, a pattern that nearly
always stands before known identifiers marks those whose form alone says nothing, and these
bring further patterns in the next.  Everything is made of SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.llm.storage import materialize, read_table

KINDS = ("email", "ip", "card", "phone")
OTHER = "identifier"
# Each form begins where the last match ended or behind a character that it cannot begin with, so
# that no long run of characters is tried from each of its places.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    OTHER: r"(?<![A-Za-z0-9])[A-Za-z]{0,3}[0-9][0-9-]{4,30}[0-9](?![A-Za-z0-9])",
}
CHECKS = {
    "email": "true",
    "ip": "forall(split(m, '[.]'), part -> coalesce(try_cast(part as bigint), 256) <= 255)",
    "card": r"""length(regexp_replace(m, '[^0-9]', '')) between 12 and 19 and aggregate(
        split(reverse(regexp_replace(m, '[^0-9]', '')), ''), struct(0 as total, 0 as place),
        (s, d) -> if(d = '', s, struct(s.total + if(s.place % 2 = 0, int(d), int(d) * 2 - if(int(d) > 4, 9, 0)) as total,
                                       s.place + 1 as place)), s -> s.total % 10 = 0)""",
    "phone": "length(regexp_replace(m, '[^0-9]', '')) between 9 and 15",
    OTHER: "true",
}
SUPPORT = 5
CONFIDENCE = 0.8
TURNS = 3
ROUNDS = 3


def spans(kind: str) -> Column:
    """Valid matches of one kind in ``text``, leftmost first without overlaps, in code points with the end exclusive."""
    form, rank = FORMS[kind].replace("\\", "\\\\"), [*KINDS, OTHER].index(kind)
    return F.expr(f"""if(text rlike '{form}', filter(transform(aggregate(
        zip_with(split(text, '{form}', -1), regexp_extract_all(text, '{form}', 0), (gap, m) -> struct(length(gap) as gap, m)),
        struct(0 as at, cast(array() as array<struct<start: int, m: string>>) as found),
        (s, x) -> struct(s.at + x.gap + coalesce(length(x.m), 0) as at,
                         if(x.m is null, s.found, array_append(s.found, struct(s.at + x.gap as start, x.m as m))) as found),
        s -> s.found), x -> struct(x.start, {rank} as rank, '{kind}' as kind, x.start + length(x.m) as `end`, x.m)),
        x -> exists(array(x.m), m -> {CHECKS[kind]})), cast(array() as array<struct<start: int, rank: int, kind: string, `end`: int, m: string>>))""")


def _base() -> Column:
    return F.array_sort(F.concat(*(F.coalesce(spans(kind), F.expr("array()")) for kind in KINDS)))


def _unseen() -> Column:
    """Identifier-like words that no span of ``base`` overlaps."""
    return F.filter(F.coalesce(spans(OTHER), F.expr("array()")),
                    lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))


def _context(x: str) -> str:
    """The two words before a span, in small letters; null where there are not two."""
    near = f"substring(text, greatest(1, {x}.start - 79), least({x}.start, 80))"
    return fr"nullif(regexp_replace(lower(regexp_extract({near}, '(?<!\\S)(\\S+\\s+\\S+)\\s*$', 1)), '\\s+', ' '), '')"


def _occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of the distinct ``patterns(pattern)`` stands in the texts, ``(pattern, total)``.

    Word pairs are counted before they meet the patterns, so that a frequent one is a single row there,
    and by a 64-bit hash, since most of them stand in no pattern.
    """
    words = F.expr(r"filter(split(lower(text), '\\s+'), w -> w <> '')")
    pairs = docs.select(words.alias("w")).select(F.explode(F.expr(
        "zip_with(slice(w, 1, greatest(size(w) - 1, 0)), slice(w, 2, size(w)), (a, b) -> xxhash64(concat(a, ' ', b)))")).alias("code"))
    return pairs.groupBy("code").agg(F.count("*").alias("total")).join(
        patterns.withColumn("code", F.xxhash64("pattern")), "code").select("pattern", "total")


def learn_patterns(docs: DataFrame) -> DataFrame | None:
    """Contexts that nearly always stand before personal data, ``(pattern, confidence)``; None where there are none.

    A pattern needs ``SUPPORT`` different known identifiers, at first the seeds.  Its confidence is
    the share of its occurrences in all documents that stand before an identifier, each weighted
    with that identifier's score: 1 for seeds, else the mean confidence of its patterns, refined in
    ``TURNS``.  Identifiers behind a pattern of at least ``CONFIDENCE`` are known from then on and bring
    further patterns, up to ``ROUNDS`` times.
    """
    holding = docs.select("text").withColumn("base", _base()).withColumn("unseen", _unseen())
    found = holding.select("text", F.explode(F.concat("base", "unseen")).alias("x")).select(
        F.expr(_context("x")).alias("pattern"), F.col("x.m").alias("instance"), (F.col("x.kind") != OTHER).alias("seed"))
    graph = materialize(found.where("pattern is not null").groupBy("pattern", "instance", "seed").agg(F.count("*").alias("n")), "graph")
    # the score of known identifiers, null for the others
    edges, accepted, counted = graph.withColumn("known", F.when(F.col("seed"), 1.0)), None, None
    for _ in range(ROUNDS):
        supported = edges.groupBy("pattern").agg(F.count("known").alias("support")).where(F.col("support") >= SUPPORT).select("pattern")
        new = materialize(supported if counted is None else supported.join(counted, "pattern", "left_anti"), "supported")
        if new.isEmpty():
            break
        total = _occurrences(docs, new)
        counted = materialize(total if counted is None else total.unionByName(counted), "occurrences")
        scored = candidates = materialize(edges.join(counted, "pattern"), "candidates").withColumn("score", F.coalesce("known", F.lit(0.0)))
        for _ in range(TURNS):
            confidence = materialize(scored.groupBy("pattern").agg(
                F.least(F.lit(1.0), F.sum(F.col("n") * F.col("score")) / F.first("total")).alias("confidence")), "confidence")
            scored = candidates.join(_mean_confidence(candidates, confidence), "instance").withColumn("score", F.coalesce("known", "mean"))
        accepted = confidence.where(F.col("confidence") >= CONFIDENCE)
        edges = graph.join(_mean_confidence(graph, accepted), "instance", "left").withColumn(
            "known", F.when(F.col("seed"), 1.0).otherwise(F.col("mean"))).drop("mean")
    return None if accepted is None or accepted.isEmpty() else accepted


def _mean_confidence(edges: DataFrame, confidence: DataFrame) -> DataFrame:
    """The mean confidence of the patterns before each identifier, ``(instance, mean)``."""
    return edges.select("pattern", "instance").join(confidence, "pattern").groupBy("instance").agg(F.avg("confidence").alias("mean"))


def find_personal_data(docs: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """Every column of ``docs`` plus ``base`` and ``found``: arrays of ``(start, rank, kind, end)`` by start, then kind.

    ``base`` has the spans of fixed form, ``found`` also the identifiers behind one of
    ``patterns``.  Null and empty texts have none; repeated rows are each returned.  Columns of these names are replaced.
    """
    rows = docs.select("text", F.struct(*(c for c in docs.columns if c not in ("text", "base", "found"))).alias("row")).withColumn("base", _base())
    if patterns is None:
        rows = rows.withColumn("found", F.col("base"))
    else:
        # what is found depends on the text alone, so copies share it
        digest = F.sha2("text", 256)
        more = rows.select(digest.alias("digest"), "text", F.explode(_unseen()).alias("x")).select(
            "digest", "x", F.expr(_context("x")).alias("pattern")).join(patterns, "pattern", "left_semi").groupBy("digest").agg(
            F.collect_set("x").alias("more"))
        rows = rows.join(more, digest == F.col("digest"), "left").withColumn(
            "found", F.array_sort(F.concat("base", F.coalesce("more", F.expr("array()")))))
    spans_of = [F.expr(f"transform({name}, x -> struct(x.start, x.rank, x.kind, x.`end`))").alias(name) for name in ("base", "found")]
    kept = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("base", "found")]
    return rows.select(*kept, *spans_of)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``; overlaps are replaced as one."""
    rows = docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    masked = F.expr("""if(size(found) = 0, text, aggregate(found, struct(0 as at, cast(array() as array<string>) as parts),
        (s, x) -> if(x.start < s.at, struct(greatest(s.at, x.`end`) as at, s.parts as parts),
                     struct(x.`end` as at, array_append(array_append(s.parts, substring(text, s.at + 1, x.start - s.at)),
                                                        concat('[', upper(x.kind), ']')) as parts)),
        s -> concat(array_join(s.parts, ''), substring(text, s.at + 1))))""")
    return find_personal_data(rows, learn_patterns(docs)).select(
        *(masked.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per fixed form, a digest of those spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_patterns(docs))
    joined = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.`end`)), ',')"
    counts = [F.expr(f"size(filter(base, x -> x.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(joined.format("base")), 256).alias("base_sha256"),
                        F.expr(joined.format("found")).alias("spans"))
