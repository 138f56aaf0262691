"""Quality rules whose cut-offs come with a guarantee on lost good texts.

A rule rejects a text when a share, such as symbols per character, is above a
cut-off. How strict may a cut-off be? Texts labelled good, which played no part in
choosing the cut-offs on offer, answer that per stratum (by default, per language):
a cut-off is allowed if so few of them would be rejected that, were the true share
`risk` or more, seeing so few would have a probability below `doubt`. That
probability is the exact binomial one, and `doubt` is divided by the number of
cut-offs tested over all rules and strata, so with probability 1 - doubt no allowed
cut-off loses more than `risk` of the good texts of its stratum. Each rule uses its
strictest allowed cut-off; without one it rejects nothing there.

Everything here runs as built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.tasks import stored

BLANK = "[ \\t-\\r]"
WINDOW = 5
RULES = ("symbols", "repeats", "duplicate_lines", "capitals")
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5)
RISK, DOUBT = 0.01, 0.05


def _repeat_words(windows: Column) -> Column:
    """How many words stand in a window that occurs twice or more. `windows` holds a
    hash per window, in order."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # neighbours in hash order with equal hashes: both places count
    pairs = F.arrays_zip(F.slice(placed, F.lit(1), F.size(placed) - 1).alias("a"),
                         F.slice(placed, F.lit(2), F.size(placed) - 1).alias("b"))
    equal = F.filter(pairs, lambda p: p["a"]["h"] == p["b"]["h"])
    places = F.array_sort(F.array_distinct(F.flatten(F.transform(
        equal, lambda p: F.array(p["a"]["i"], p["b"]["i"])))))
    # each place covers WINDOW words, or as many as come before the next place
    return F.aggregate(
        places, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
        lambda acc: acc["n"])


def measure_texts(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns in `keep` and, from each whole text: n_words, word_chars (code
    points in words), n_symbols, n_dup_lines (lines with a word that equal an earlier
    one), n_repeat_words (words in a 5-word window found twice or more), n_lines
    (lines with a word) and n_capitals. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        *keep,
        (F.length(text) - F.regexp_count(text, F.lit(BLANK))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.array_remove(F.split(text, BLANK + "+"), "").alias("_words"),
        F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]")),
                    lambda x: F.xxhash64(x)).alias("_lines"))
    last = F.size("_words") - WINDOW
    rows = rows.withColumn("_windows", F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])))
        .otherwise(F.array().cast("array<bigint>")))
    # most texts repeat no window; only the others need their places
    repeats = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                     _repeat_words(F.col("_windows"))).otherwise(0)
    return rows.select(
        *keep, F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"), F.size("_lines").cast("long").alias("n_lines"),
        "n_capitals")


def _share(rule: str) -> Column:
    part, whole = {"symbols": ("n_symbols", "word_chars"), "repeats": ("n_repeat_words", "n_words"),
                   "duplicate_lines": ("n_dup_lines", "n_lines"),
                   "capitals": ("n_capitals", "word_chars")}[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def chance_of_so_few(rejected: Column, tried: Column, share: float) -> Column:
    """Probability that at most `rejected` of `tried` are rejected if each is with
    probability `share`: the binomial distribution, summed term by term from logs."""
    first = tried * F.log1p(F.lit(-share))
    odds = F.log(F.lit(share / (1 - share)))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((tried - i + 1) / i) + odds
        return F.struct(term.alias("term"), (acc["sum"] + F.exp(term)).alias("sum"))

    # at or above the expected number nothing can be shown, so it need not be summed
    return F.when(rejected >= tried * share, F.lit(1.0)).when(rejected == 0, F.exp(first)).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(rejected, F.lit(1))),
                    F.struct(first.alias("term"), F.exp(first).alias("sum")), add, lambda acc: acc["sum"]))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK,
                      doubt: float = DOUBT) -> DataFrame:
    """One row per stratum with the strictest allowed cut-off of each rule, null if
    none is. `measured` has doc_id, stratum and the counts; labels (doc_id, quality)
    count once an id, and only if all an id's labels are 1."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("worst")).where("worst = 1").select("doc_id")
    tests = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff"),
                               F.sum((_share(rule) > cut).cast("long")).alias("rejected"))
                      for rule in RULES for cut in CUTOFFS])
    counted = stored(measured.join(good, "doc_id").groupBy("stratum").agg(
        F.count(F.lit(1)).alias("tried"), tests.alias("tests")), "rule-tests")
    per_test = doubt / (len(RULES) * len(CUTOFFS) * max(counted.count(), 1))
    allowed = counted.select("stratum", "tried", F.inline("tests")).where(
        chance_of_so_few(F.col("rejected"), F.col("tried"), risk) <= per_test)
    return allowed.groupBy("stratum").agg(
        *[F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"cut_{rule}") for rule in RULES])


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK,
                        doubt: float = DOUBT) -> DataFrame:
    """Every row of docs (doc_id, text and the stratum column) with the counts of
    `measure_texts`, base_failed (under 10 words, or over a fifth of the words in
    repeated windows) and kept (neither base_failed nor rejected by a rule).

    Null strata form a stratum of their own. Repeated rows each get a row. Without
    labels, or with too few to show anything, only the base rules reject."""
    rows = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    measured = stored(measure_texts(rows, "doc_id", "stratum"), "text-measures")
    cuts = certified_cutoffs(measured, labels, risk, doubt)
    rejected = reduce(lambda a, b: a | b, [
        F.coalesce(_share(rule) > F.col(f"cut_{rule}"), F.lit(False)) for rule in RULES])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # one small row per stratum
    return measured.join(F.broadcast(cuts), "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))
