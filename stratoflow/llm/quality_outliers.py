"""Quality rules: plain limits, then robust multivariate outliers among documents of one language and source."""

from __future__ import annotations

from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.llm.scratch import checkpointed, written
from stratoflow.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Documents that a language and source needs for estimates of its own; smaller ones of a language are taken together.
MIN_GROUP = 200
#: Concentration steps from each start.
STEPS = 4
#: The squared distance beyond which a document goes: what one in a billion of normally distributed ones has.
CUTOFF = 48.0
#: Median of the squared distance of normally distributed vectors of four statistics.
CHI2_MEDIAN = 3.357
#: Each transformed statistic and the least standard deviation it is given.
STATISTICS = {"word_length": 0.03, "symbol_share": 0.005, "capital_share": 0.02, "repeat_share": 0.05}


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that the text has twice or more."""
    n = F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    zipped = F.arrays_zip(*(F.slice(words, i + 1, n).alias(f"w{i}") for i in range(WINDOW_WORDS)))
    windows = F.transform(zipped, lambda z: F.xxhash64(*(z[f"w{i}"] for i in range(WINDOW_WORDS))))

    def covered(own: Column) -> Column:
        placed = F.transform(own, lambda window, at: F.struct(window.alias("window"), at.alias("at")))

        def twice(ordered: Column) -> Column:
            def near(x: Column, i: Column) -> Column:
                before = F.get(ordered, i - 1)["window"].eqNullSafe(x["window"])
                return before | F.get(ordered, i + 1)["window"].eqNullSafe(x["window"])

            return F.sort_array(F.transform(F.filter(ordered, near), lambda x: x["at"]))

        start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW_WORDS).alias("last"))
        grow = lambda so_far, at: F.struct((so_far["total"] + F.least(F.lit(WINDOW_WORDS), at - so_far["last"])).alias("total"), at.alias("last"))
        return F.aggregate(_let(F.sort_array(placed), twice), start, grow, lambda end: end["total"])

    return _let(windows, lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(covered(own)))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows without their text and with counts of its words, symbols, capitals, repeated lines and repeated words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    rest = [c for c in docs.columns if c != text]
    counted = docs.select(
        *rest,
        F.array_remove(F.split(whole, BLANKS), "").alias("words"),
        F.char_length(F.regexp_replace(whole, SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace(whole, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
    )
    return counted.select(
        *rest,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_capitals",
        "n_dup_lines",
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def _transformed() -> dict[str, Column]:
    """Shares and lengths, drawn towards the usual in short texts so that those scatter no more than long ones."""
    chars, words = F.col("word_chars"), F.col("n_words")
    return {
        "word_length": F.log((chars + 300) / (words + 50)),
        "symbol_share": F.col("n_symbols") / (chars + 50),
        "capital_share": F.col("n_capitals") / (chars + 300),
        "repeat_share": F.col("n_repeat_words") / (words + 50),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from the estimate that has been joined to it."""
    solved: list[Column] = []
    for i, name in enumerate(STATISTICS):
        left = reduce(lambda x, k: x - F.col(f"l{i}{k}") * solved[k], range(i), F.col(name) - F.col(f"c{i}"))
        solved.append(left / F.col(f"l{i}{i}"))
    return reduce(add, (s * s for s in solved))


def _factored(moments: DataFrame) -> DataFrame:
    """Covariances s_ij replaced by their Cholesky factor l_ij and its determinant; least variances are added first."""
    floors = list(STATISTICS.values())
    for j in range(len(floors)):
        for i in range(j, len(floors)):
            left = reduce(lambda x, k: x - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"s{j}{i}"))
            left = F.sqrt(F.greatest(left, F.lit(0.0)) + floors[j] ** 2) if i == j else left / F.col(f"l{j}{j}")
            moments = moments.withColumn(f"l{i}{j}", left)
    size = range(len(floors))
    factor = [f"l{i}{j}" for i in size for j in range(i + 1)]
    return moments.select("peers", "start", *(f"c{i}" for i in size), *factor, reduce(mul, (F.col(f"l{i}{i}") for i in size)).alias("determinant"))


def _moments(rows: DataFrame) -> DataFrame:
    names = list(STATISTICS)
    means = [F.avg(n).alias(f"c{i}") for i, n in enumerate(names)]
    covariances = [F.covar_pop(names[i], names[j]).alias(f"s{i}{j}") for i in range(len(names)) for j in range(i, len(names))]
    return _factored(rows.groupBy("peers", "start").agg(*means, *covariances))


def minimum_covariance_estimates(rows: DataFrame) -> DataFrame:
    """Centre and scatter of the half of each group ``peers`` whose covariance has the smallest determinant.

    Two starts, from medians with median deviations and from means with covariances, are improved by steps
    that each take the nearer half of the group and estimate anew. The better end counts, scaled so that the
    median distance in the group is that of a normal distribution.
    """
    names = list(STATISTICS)
    medians = rows.groupBy("peers").agg(*(F.percentile_approx(n, 0.5).alias(f"c{i}") for i, n in enumerate(names)))
    spreads = rows.join(medians, "peers").groupBy("peers").agg(
        *(F.first(f"c{i}").alias(f"c{i}") for i in range(len(names))),
        *((F.percentile_approx(F.abs(F.col(n) - F.col(f"c{i}")), 0.5) * 1.4826).alias(f"m{i}") for i, n in enumerate(names)),
    )
    diagonal = [(F.col(f"m{i}") * F.col(f"m{i}") if i == j else F.lit(0.0)).alias(f"s{i}{j}") for i in range(len(names)) for j in range(i, len(names))]
    robust = _factored(spreads.select("peers", F.lit(0).alias("start"), *(f"c{i}" for i in range(len(names))), *diagonal))
    estimates = checkpointed(robust.unionByName(_moments(rows.withColumn("start", F.lit(1)))))
    for _ in range(STEPS):
        measured = rows.join(estimates, "peers").select("peers", "start", *names, _distance().alias("distance"))
        half = measured.groupBy("peers", "start").agg(F.percentile_approx("distance", 0.5).alias("median"))
        estimates = checkpointed(_moments(measured.join(half, ["peers", "start"]).where("distance <= median")))
    best = estimates.groupBy("peers").agg(F.min_by("start", "determinant").alias("start"))
    best = estimates.join(best, ["peers", "start"])
    scale = rows.join(best, "peers").groupBy("peers").agg(F.percentile_approx(_distance(), 0.5).alias("median_distance"))
    return checkpointed(best.join(scale, "peers").drop("start"))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document with its counts, ``base_failed``, its squared ``distance`` and whether it is ``kept``.

    Documents with too few words or too many repeated ones fail the plain limits. The others are compared with
    their language and source, small sources of a language with one another, and what is left with all such
    leftovers; those far from the robust centre go. A null text has no words; null languages and sources are
    values of their own; repeated rows are judged each; an empty table gives no rows.
    """
    named = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    counts = text_statistics(named)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = written(counts.select("*", failed.alias("base_failed")), "statistics")
    good = counts.where("not base_failed")
    sizes = good.groupBy("lang", "source").count()
    spare = F.sum(F.when(F.col("count") < MIN_GROUP, F.col("count")).otherwise(0))
    rest = sizes.groupBy(F.col("lang").alias("of")).agg(spare.alias("spare"))
    peers = F.when(F.col("count") >= MIN_GROUP, F.to_json(F.struct("lang", "source")))
    peers = peers.when(F.col("spare") >= MIN_GROUP, F.to_json(F.struct("lang"))).otherwise("{}")
    named = sizes.join(rest, F.col("lang").eqNullSafe(F.col("of"))).select(F.col("lang").alias("l"), F.col("source").alias("s"), peers.alias("peers"))
    grouped = counts.join(checkpointed(named), F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    grouped = grouped.select(*counts.columns, "peers", *(c.alias(n) for n, c in _transformed().items()))
    estimates = minimum_covariance_estimates(grouped.where("not base_failed"))
    distance = F.when(~F.col("base_failed"), _distance() * CHI2_MEDIAN / F.greatest("median_distance", F.lit(CHI2_MEDIAN)))
    judged = grouped.join(estimates, "peers", "left").withColumn("distance", distance)
    return judged.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))).alias("kept"), "distance",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like the rest of their language and source?"""
    return judge_quality(read_table(spark, tables_dir, "documents"))
