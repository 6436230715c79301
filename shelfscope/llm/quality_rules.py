"""Quality filtering by a decision list learned from labelled documents.

Each text is reduced to a few counts. From documents labelled good and bad,
sequential covering learns rules that recognise bad ones: a rule is grown one
threshold at a time, always the one that best separates what the rule still
covers, then cut back as far as documents that weren't used for growing allow;
the documents it covers are set aside and the next rule is learned from the
rest. The rules read like ``symbol_share > 0.1 AND n_words > 40`` and are applied
as one ordered conditional expression, so a verdict can be explained and changed
by hand.

All steps are DataFrame operations; learning works on the counts, never on texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import WORD, read_table
from shelfscope.session import materialize

WINDOW = 8
# Shares and averages that rules may test, over the columns of ``text_counts``.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}
LEVELS = [0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99, 0.995]
SAMPLE_DOCS = 20_000


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the text, each counted once."""
    hashes = F.when(F.size(words) >= window, F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)),
                                                         lambda at: F.xxhash64(F.slice(words, at, F.lit(window))))).otherwise(F.expr("array(0L)"))

    def covered(starts: Column) -> Column:
        # Each repeated window adds the words up to the next one's start, the last one all of its own.
        gaps = F.zip_with(F.slice(starts, F.lit(2), F.size(starts)), F.slice(starts, F.lit(1), F.size(starts) - 1), lambda b, a: F.least(b - a, F.lit(window)))
        return F.aggregate(gaps, F.lit(window), lambda total, gap: total + gap)

    def starts_of_equal(pairs: Column) -> Column:
        same = lambda pair, k: F.coalesce(pair["hash"] == F.get(pairs, k)["hash"], F.lit(False))      # no row past either end
        return F.sort_array(F.transform(F.filter(pairs, lambda pair, k: same(pair, k - 1) | same(pair, k + 1)), lambda pair: pair["at"]))

    # One-element arrays name a computed array, so that it isn't computed again for each element.
    def count(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda value, at: F.struct(value.alias("hash"), at.alias("at"))))
        starts = F.transform(F.array(pairs), starts_of_equal)
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(F.element_at(F.transform(starts, covered), 1))

    return F.element_at(F.transform(F.array(hashes), count), 1)


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts per text: words, their characters, symbols, repeated lines and words, and more.

    NULL counts as an empty text. Windows are compared by a 64-bit hash of
    their words. The text itself isn't returned.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = texts.select("doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
                       F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    matches = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    return cut.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        matches("[#*$%&|<>]").alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"), F.size("lines").alias("n_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"), matches("[!?]").alias("n_marks"), matches(r"\p{Lu}").alias("n_capitals"))


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    bound: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.bound!r}D"


Rule = tuple[Test, ...]


def as_column(rule: Rule) -> Column:
    return F.expr(" AND ".join(map(str, rule)))


def covers(rules: list[Rule]) -> Column:
    """The decision list as a conditional expression: the number of the first rule that fits, else NULL."""
    verdict = F.lit(None).cast("int")
    for place, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(as_column(rule), F.lit(place)).otherwise(verdict)
    return verdict


def learn_rules(examples: DataFrame, features: list[str], max_rules: int = 12, max_tests: int = 3,
                min_precision: float = 0.9, min_cover: int = 3) -> list[Rule]:
    """Rules for ``bad`` rows of ``(grow, bad, *features)``; ``grow`` says which rows grow rules and which prune them.

    A rule is kept if it covers ``min_cover`` bad rows and at least
    ``min_precision`` of what it covers is bad, over all rows no earlier rule
    covers. Each step is one small aggregation.
    """
    bounds = examples.where("bad").agg(*[F.percentile_approx(f, LEVELS, 10_000).alias(f) for f in features]).first()
    both = examples.agg(*[F.percentile_approx(f, LEVELS, 10_000).alias(f) for f in features]).first()
    cuts = sorted({(f, float(b)) for f in features for b in [*(bounds[f] or []), *(both[f] or [])]})
    if not cuts:
        return []
    spark = examples.sparkSession
    table = F.broadcast(spark.createDataFrame(cuts, "feature string, bound double"))
    tall = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
    n_bad, n_good = F.count_if("bad"), F.count_if(~F.col("bad"))

    def tallies(rows: DataFrame, prefixes: list[Rule]) -> list[tuple[int, int]]:
        """Bad and good rows that each of the rules covers."""
        counts = rows.agg(*[F.struct(F.count_if(as_column(p) & F.col("bad")), F.count_if(as_column(p) & ~F.col("bad"))) for p in prefixes]).first()
        return [tuple(c) for c in counts]

    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = examples.where(covers(rules).isNull())
        rule: Rule = ()
        rows, seen = left.where("grow"), None
        while len(rule) < max_tests:
            inside = rows.where(as_column(rule)) if rule else rows
            side = F.inline(F.array(*[F.struct(F.lit(a).alias("above")) for a in (True, False)]))
            counts = (inside.select("bad", tall).join(table, "feature").select("*", side)
                      .where((F.col("value") > F.col("bound")) == F.col("above")).groupBy("feature", "above", "bound").agg(n_bad.alias("bad"), n_good.alias("good")))
            total = inside.agg(n_bad.alias("bad"), n_good.alias("good")).first()
            if not total.bad or not total.good:
                break
            # How much surer a covered row is bad than before, times the bad rows covered.
            sure = lambda bad, good: F.log2((bad + 0.5) / (bad + good + 1.0))
            gain = F.col("bad") * (sure(F.col("bad"), F.col("good")) - sure(F.lit(total.bad), F.lit(total.good)))
            best = counts.withColumn("gain", gain).orderBy(F.desc("gain"), "feature", "above", "bound").first()
            if best is None or best.gain <= 1e-9 or best.bad < min_cover:
                break
            rule += (Test(best.feature, best.above, best.bound),)
            seen = best
            if not best.good:
                break
        if not rule or seen is None:
            break
        prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
        held = tallies(left.where("NOT grow"), prefixes)
        worth = [(bad - good) / (bad + good + 1) for bad, good in held]
        rule = prefixes[worth.index(max(worth))]
        bad, good = tallies(left, [rule])[0]
        if bad < min_cover or bad < min_precision * (bad + good):
            break
        rules.append(rule)
    return rules


def with_features(counts: DataFrame) -> DataFrame:
    return counts.select("*", *[F.expr(e).cast("double").alias(f"f_{name}") for name, e in FEATURES.items()])


def judge(counts: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Add ``kept`` to ``text_counts`` rows, by rules learned from ``labels.quality`` (0 bad, 1 good).

    At most ``sample_docs`` labelled documents are learned from, those whose
    ids hash lowest. Without labels every document is kept.
    """
    chosen = (labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.max("quality") == 0).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    names = [f"f_{name}" for name in FEATURES]
    rated = with_features(counts)
    examples = materialize(rated.join(F.broadcast(chosen), "doc_id").select(
        (F.pmod(F.xxhash64(F.lit("grow"), "doc_id"), F.lit(3)) < 2).alias("grow"), "bad", *names))
    rules = learn_rules(examples, names)
    return rated.withColumn("rule", covers(rules)).withColumn("kept", F.col("rule").isNull()).drop(*names)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and verdict: fixed limits on length and repetition first, then the learned rules."""
    counts = materialize(text_counts(read_table(spark, folder, "documents")))
    judged = judge(counts, read_table(spark, folder, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))
