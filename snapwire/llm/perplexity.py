"""Quality rules for documents, with language-specific perplexity bands.

For each language Spark counts every run of ``ORDER`` bytes of UTF-8 text, and fits an n-gram
model with modified Kneser-Ney smoothing to the counts.  Counts and probabilities are tables
that grow with the documents.  A document is kept while its perplexity lies within the band
of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwire.llm.storage import materialize, read_table
from snapwire.llm.words import WHITE_SPACE, add_counts, slices, utf8

ORDER = 6
BEGIN, END = 255, 254  # bytes that UTF-8 never uses
LANGUAGE = 8 * ORDER  # a language's number stands above the bytes of an n-gram
HEAD = 2_000_000
KEPT = 2_000_000
BELOW, ABOVE = 3.0, 4.0
LEAST_WORDS = 50
REPEATED_PERCENT = 50


def _grams(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text, and its end: the byte with the ``ORDER - 1`` before it, and the row it belongs to."""
    data, at = utf8(part.column("text"))
    rows = np.arange(part.num_rows)
    s = np.full(len(data) + ORDER * part.num_rows, BEGIN, np.int64)
    s[np.arange(len(data)) + ORDER * np.repeat(rows, np.diff(at)) + ORDER - 1] = data
    s[at[1:] + ORDER * rows + ORDER - 1] = END
    codes = np.zeros(max(0, len(s) - ORDER + 1), np.int64)
    for k in range(ORDER):
        codes = codes << 8 | s[k:k + len(codes)]
    return codes[s[ORDER - 1:] != BEGIN], np.repeat(rows, np.diff(at) + 1)


def count_grams(docs: DataFrame) -> DataFrame:
    """Counts of all n-grams by language: ``lang, gram, n``; each task sums up its own first."""

    def rows(languages: dict[str | None, int], keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        names = pa.array(list(languages), pa.string())
        for k in range(0, len(keys), 100_000):
            some = keys[k:k + 100_000]
            yield pa.RecordBatch.from_arrays([names.take(pa.array(some >> LANGUAGE)), pa.array(some & (1 << LANGUAGE) - 1),
                                              pa.array(counts[k:k + 100_000])], ["lang", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str | None, int] = {}
        keys = counts = np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch):
                codes, row = _grams(part)
                number = np.array([languages.setdefault(x, len(languages)) for x in part.column("lang").to_pylist()], np.int64)
                new, n = np.unique(number[row] << LANGUAGE | codes, return_counts=True)
                keys, counts = add_counts(np.concatenate([keys, new]), np.concatenate([counts, n]))
                if len(keys) > KEPT or len(languages) > 10_000:
                    yield from rows(languages, keys, counts)
                    languages, keys, counts = {}, keys[:0], counts[:0]
        yield from rows(languages, keys, counts)

    # few tasks, as each sends most n-grams of its languages once
    tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism
    counted = docs.select("lang", "text").coalesce(tasks).mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _discounts(level: DataFrame) -> DataFrame:
    """What modified Kneser-Ney smoothing takes from counts of one, two, and three or more: a row for each language."""
    found = [F.greatest(F.count_if(F.col("n") == k), F.lit(1)) for k in (1, 2, 3, 4)]
    share = found[0] / (found[0] + 2 * found[1])
    return level.groupBy(F.col("lang").alias("of")).agg(*(
        F.greatest(F.lit(0.05), F.least(F.lit(0.95 * k), k - (k + 1) * share * found[k] / found[k - 1])).alias(f"cut{k}")
        for k in (1, 2, 3)))


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """Add to ``counts(lang, gram, n)`` how probable the last byte of each n-gram is after the others.

    ``p`` is its probability under modified Kneser-Ney smoothing; an n-gram with a count of 0 gets
    that of an unseen one.  ``others`` is the probability if this occurrence had not been
    counted, so that a text is not expected only because the model has seen it.
    """
    levels = [counts]
    for k in range(ORDER - 1, 0, -1):
        # shorter n-grams count the distinct bytes before them
        shorter = F.col("gram").bitwiseAND((1 << 8 * k) - 1)
        levels.append(materialize(levels[-1].groupBy("lang", shorter.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")), "shorter"))

    def cut(n: Column) -> Column:
        return F.when(n < 1, 0.0).when(n == 1, F.col("cut1")).when(n == 2, F.col("cut2")).otherwise(F.col("cut3"))

    def smooth(n: Column, total: Column, left: Column, lower: Column) -> Column:
        return F.when(total > 0, (n - cut(n) + left * lower) / total).otherwise(lower)

    n, once, gram = F.col("n"), F.least(F.col("n"), F.lit(1)), F.col("gram")
    found = None
    for k, level in enumerate(reversed(levels), 1):
        # all rows that an n-gram needs have the bytes between its first and last, so each level is shuffled once
        level = level.withColumn("middle", F.shiftright(gram, 8).bitwiseAND((1 << 8 * max(0, k - 2)) - 1))
        if found is None:
            level = level.withColumns({"lower": F.lit(1 / 256), "lower_others": F.lit(1 / 256)})
        else:
            below = found.select("lang", "gram", F.shiftright(gram, 8).alias("middle"), F.col("p").alias("lower"),
                                 F.col("others").alias("lower_others"))
            same_end = Window.partitionBy("lang", "middle", gram.bitwiseAND(255))  # at most 257 rows
            level = level.unionByName(below, allowMissingColumns=True).repartition("lang", "middle").withColumns(
                {x: F.max(x).over(same_end) for x in ("lower", "lower_others")}).where(n.isNotNull())
        after = Window.partitionBy("lang", "middle", F.shiftright(gram, 8))  # at most 256 rows
        cuts = F.broadcast(_discounts(levels[-k]))
        level = level.join(cuts, F.col("lang").eqNullSafe(F.col("of"))).withColumns(
            {"total": F.sum(n).over(after), "left": F.sum(cut(n)).over(after)})
        found = level.select(
            "lang", "gram", "n", smooth(n, F.col("total"), F.col("left"), F.col("lower")).alias("p"),
            smooth(n - once, F.col("total") - once, F.col("left") - cut(n) + cut(n - once),
                   F.when(n == 1, F.col("lower_others")).otherwise(F.col("lower"))).alias("others"))
    return found


def fit_grams(docs: DataFrame) -> DataFrame:
    """The model of all documents: ``lang, gram, n, score``, with log10 probabilities; those without a language share one."""
    found = gram_probabilities(materialize(count_grams(docs), "grams"))
    return materialize(found.select("lang", "gram", "n", F.log10("others").cast("float").alias("score")), "scores")


def _word_figures(text: str) -> tuple[int, int, int, int, int]:
    data = text.encode()
    words = data.split()
    symbols = sum(map(data.count, b"#*$%&|<>"))
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times: dict[tuple, int] = {}
        for window in windows:
            times[window] = times.get(window, 0) + 1
        covered = -1
        for k, window in enumerate(windows):
            if times[window] > 1:
                repeated += k + 2 - max(covered, k - 1)
                covered = k + 2
    return len(words), len(text) - sum(map(data.count, WHITE_SPACE)), symbols, len(lines) - len(set(lines)), repeated


def _frequent(grams: DataFrame) -> tuple[tuple[dict[str | None, int], np.ndarray, np.ndarray], DataFrame]:
    """Languages, sorted keys and scores of the most frequent n-grams, ``HEAD`` at most; and the table of all others."""
    size = F.floor(F.log2("n") * 8)
    least, total = 1 << 10, 0
    for row in sorted(grams.groupBy(size.alias("size")).count().collect(), reverse=True):
        total += row["count"]
        if total > HEAD:
            break
        least = row["size"]
    head = grams.where(size >= least).select("lang", "gram", "score").toArrow()
    names = head["lang"].combine_chunks().dictionary_encode(null_encoding="encode")
    languages = {name: k for k, name in enumerate(names.dictionary.to_pylist()[:10_000])}
    number = names.indices.to_numpy().astype(np.int64)
    keys = number << LANGUAGE | head["gram"].to_numpy()
    order = np.argsort(keys)
    others = grams.where(size < least)
    if len(names.dictionary) > len(languages):
        order, others = order[number[order] < len(languages)], grams
    return (languages, keys[order], head["score"].to_numpy()[order]), others


def quality_figures(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """Word counts and ``log_perplexity`` (log10, by word; null without words) of every document.

    ``grams`` is the model of the same documents.  The scores of frequent n-grams go to all
    tasks; those of the others are joined.
    """
    frequent, others = _frequent(grams)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, known, score = shared.value
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                size = part.num_rows
                figures = np.array([_word_figures(text or "") for text in part.column("text").to_pylist()], np.int64).T
                codes, row = _grams(part)
                number = np.array([languages.get(x, -1) for x in part.column("lang").to_pylist()], np.int64)
                keys = number[row] << LANGUAGE | codes
                order = np.argsort(keys)  # sorted keys are found faster
                at = np.zeros(len(keys), np.int64)
                at[order] = np.minimum(np.searchsorted(known, keys[order]), max(0, len(known) - 1))
                hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                sums = np.bincount(row[hit], score[at[hit]], size).astype(float)  # whole numbers if nothing is hit
                rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(row[~hit], minlength=size))].astype(np.int32)),
                                                pa.array(codes[~hit]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"), *map(pa.array, figures), pa.array(first + np.arange(size)), pa.array(sums), rare],
                    ["doc_id", "lang", *names, "row", "sum", "rare"])
                first += size

    # written once, as rows are numbered by task
    measured = materialize(docs.select("doc_id", "lang", "text").mapInArrow(
        measure, f"doc_id long, lang string, {', '.join(f'{x} long' for x in names)}, row long, sum double, rare array<long>"), "measured")
    rare = measured.select("row", F.col("lang").alias("of"), F.explode("rare").alias("code")).join(
        others, F.col("of").eqNullSafe(F.col("lang")) & (F.col("code") == F.col("gram"))).groupBy("row").agg(F.sum("score").alias("more"))
    mean = -(F.col("sum") + F.coalesce("more", F.lit(0.0))) / F.col("n_words")
    return measured.join(rare, "row", "left").select(
        "doc_id", "lang", *names, F.when(F.col("n_words") > 0, mean).alias("log_perplexity"))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge ``docs(doc_id, text, lang)``: one row each with its figures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated runs of three.
    The band of a language reaches from its lower quartile of perplexity, less ``BELOW`` times
    the distance between the quartiles, to ``ABOVE`` times that distance over the upper one; the
    quartiles are those of all its documents that pass the base rules.  Null texts count as empty and fail.
    """
    figures = materialize(quality_figures(docs, fit_grams(docs)).withColumn("base_failed", F.expr(
        f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {REPEATED_PERCENT} * n_words")), "figures")
    quarters = figures.where("not base_failed").groupBy("lang").agg(
        F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("q"))
    bands = quarters.select(F.col("lang").alias("of"), F.expr(f"q[0] - {BELOW} * (q[1] - q[0])").alias("low"),
                            F.expr(f"q[1] + {ABOVE} * (q[1] - q[0])").alias("high"))
    # a row for each language
    judged = figures.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("of")), "left")
    within = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & within).drop("of", "low", "high")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdicts for the whole ``documents`` table."""
    return quality_rules(read_table(spark, folder, "documents"))
