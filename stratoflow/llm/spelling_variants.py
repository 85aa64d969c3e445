"""Spelling variants: words one edit apart, found through pivotal bigrams, and the form each belongs to.

Two disjoint bigrams of a word cannot both be broken by one edit. So of two words one edit apart, one has a
pivot, out of two disjoint ones, that is among the rarest bigrams of the other. Only these meet in a join, and
only at the positions that an edit can bring about.
"""

from __future__ import annotations

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratoflow.llm.scratch import checkpointed, written

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Letters that a word needs: with fewer than three bigrams there may be no two disjoint ones.
LEAST_LETTERS = 4
#: How many times as frequent as a word its form must be.
FORM_RATIO = 10
#: Parts of a word, one of which holds the edit while the others stay as they are.
PARTS = 4
#: Bigram counts that may be sent to every task, at about 40 bytes each.
SENT_BIGRAMS = 100_000


def document_words(docs: DataFrame, letters: str = LETTERS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``word``) for every run of letters in the texts, with A to Z in lower case; a null text has none."""
    run = F.explode(F.regexp_extract_all(text, F.lit(letters), F.lit(0))).alias("word")
    lower = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", ascii_uppercase, ascii_lowercase)).otherwise(F.col("word"))
    return docs.select(F.col(key), run).select(key, lower.alias("word"))


def _pivots(grams: Column) -> Column:
    """The positions of the two disjoint bigrams with the smallest sum of counts.

    ``grams`` has one (count, at) for each position in turn, null where no pivot may lie. ``one`` is the best single
    bigram so far, ``older`` the best that doesn't touch the next one, ``two`` the best pair.
    """
    single, pair = "struct<count: bigint, at: int>", "struct<count: bigint, first: int, second: int>"
    start = F.struct(*(F.lit(None).cast(t).alias(n) for n, t in (("older", single), ("one", single), ("two", pair))))

    def step(best: Column, gram: Column) -> Column:
        both = F.struct((best.older["count"] + gram["count"]).alias("count"), best.older["at"].alias("first"), gram["at"].alias("second"))
        both = F.when(best.older.isNotNull() & gram.isNotNull(), both)
        return F.struct(best.one.alias("older"), F.least(best.one, gram).alias("one"), F.least(best.two, both).alias("two"))

    return F.aggregate(grams, start, step, lambda best: F.array(best.two["first"], best.two["second"]))


def _signatures(words: DataFrame) -> DataFrame:
    """Each word with its ``prefix``, the three rarest bigrams and their repeats, and its two ``pivots`` among them."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select("word", "n", F.posexplode(F.transform(places, lambda p: F.substring("word", p, F.lit(2)))).alias("at", "gram"))
    counts = checkpointed(grams.groupBy("gram").agg(F.count("*").alias("count")))
    counts = F.broadcast(counts) if counts.count() <= SENT_BIGRAMS else counts
    ranked = grams.join(counts, "gram").groupBy("word", "n").agg(F.sort_array(F.collect_list(F.struct("count", "gram", "at"))).alias("grams"))
    last = F.col("grams")[2]
    prefix = F.filter("grams", lambda g: F.struct(g["count"], g["gram"]) <= F.struct(last["count"], last["gram"]))
    ranked = ranked.select("word", "n", F.length("word").alias("letters"), prefix.alias("prefix"))
    allowed = F.map_from_entries(F.transform("prefix", lambda g: F.struct(g["at"], g["count"])))
    in_turn = F.transform(F.sequence(F.lit(0), F.col("letters") - 2), lambda p: F.when(allowed[p].isNotNull(), F.struct(allowed[p].alias("count"), p.alias("at"))))
    return ranked.withColumn("pivots", _pivots(in_turn))


def _placed(grams: DataFrame) -> DataFrame:
    """Each bigram once for every part of a word of ``letters`` letters that an edit may lie in.

    ``place`` is a hash of the bigram, that length, and what stands before and after the part.
    """
    cuts = [F.floor(F.col("letters") * i / PARTS).cast("int") for i in range(PARTS + 1)]
    sides = [(F.left("word", start), F.right("word", F.col("letters") - end)) for start, end in pairwise(cuts)]
    places = F.array(*(F.xxhash64("gram", "letters", F.lit(i), before, after) for i, (before, after) in enumerate(sides)))
    return grams.select(F.explode(places).alias("place"), "word", "n", "at")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two of the distinct words that are exactly one edit apart, both ways round.

    A pivot meets the same bigram of another word only where all but the edited part of the words agrees.
    """
    signed = written(_signatures(words), "bigrams")
    pivots = F.filter("prefix", lambda g: F.array_contains("pivots", g["at"]))
    asked = signed.select("word", "n", "letters", F.inline(pivots)).withColumn("grown", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
    asked = _placed(asked.withColumn("letters", F.col("letters") + F.col("grown")))
    held = _placed(signed.select("word", "n", "letters", F.inline("prefix")))
    held = held.select("place", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("at").alias("other_at"))
    close = (F.abs(F.col("at") - F.col("other_at")) <= 1) & (F.levenshtein("word", "other", 1) == 1)
    found = asked.join(held, "place").where(close)
    turned = found.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return found.select(turned.columns).unionByName(turned).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: where following the forms ends.

    Each round doubles the steps taken. Counts grow tenfold or so at every step, so there are few rounds.
    """
    roots, moved = checkpointed(forms.select("word", F.col("form").alias("root"))), True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.select("word", "root").join(ahead, "root", "left")
        roots = checkpointed(roots.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not roots.where("moved").isEmpty()
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per distinct ``word`` of the given occurrences that is long and frequent enough.

    ``n`` counts its occurrences and ``n_near`` the words exactly one inserted, deleted or replaced code point away.
    The most frequent of those (of equals, the first in code-point order) is the word's ``form``, with its count
    ``form_n``, if it occurs ``ratio`` times as often or more; otherwise both are null. ``root`` is the last word
    reached by following forms, or the word itself. Null words and other columns are ignored; no words give no rows.
    """
    if least_letters < LEAST_LETTERS or ratio < 2:
        raise ValueError(f"words need {LEAST_LETTERS} letters and forms twice the count")
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counts = written(counts, "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form")))
    near = near_words(counts).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = -F.col("best.n") >= ratio * F.col("n")
    near = near.select("word", "n_near", F.when(formed, F.col("best.form")).alias("form"), F.when(formed, -F.col("best.n")).alias("form_n"))
    near = written(near, "near-words")
    found = counts.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
    root, n_near = F.coalesce("root", "word").alias("root"), F.coalesce("n_near", F.lit(0)).alias("n_near")
    return found.select("word", "form", root, "n", n_near, "form_n")
