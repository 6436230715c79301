"""Secrets in text: known forms by pattern, unknown ones by a battery of randomness tests.

Known forms are assignments such as ``token = "..."``, access key ids and long
hexadecimal strings. Beyond those, every long string that holds digits and
letters is tested for looking drawn at random. Its encoding (hexadecimal, base32
or base64) is inferred from its characters, and over that alphabet three
statistics are taken: chi-squared for equal use of all characters, the number of
runs above and below the alphabet's middle, and the correlation of neighbours.
For a random key each is near zero, in standard deviations; for names, paths and
counters at least one seldom is.

So every statistic is evidence: its density for a random string over the flat one
assumed for ordinary text. A fourth piece is how the string is spelled, as names
stay within one kind of character for a while and use some letters more than
others. Together they bound the probability that ordinary text is as much like
a random string, and Benjamini and Hochberg's procedure over the strings of all
documents picks the cut-off at which at most ``false_share`` of those reported
are ordinary. Long strings thus pass easily and short ones only with strong evidence.

Everything is a column expression; the only thing taken from the whole corpus
is the cut-off, from counts per rounded probability. Long texts are searched in
parts, cut where no secret can lie, so the time grows with the length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.common import read_table
from shelfscope.session import materialize

# Kind, pattern, group whose length counts, and the length it needs.
KNOWN = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
KINDS = (*(k for k, *_ in KNOWN), RANDOM)
SYMBOL = "[A-Za-z0-9+/_-]"
# From its first character on, 20 symbols or more with a digit among them, or 16 as
# the value of a name, which is no part of it; then padding.
CANDIDATE = rf"(?<!{SYMBOL})(?=[A-Za-z+/_-]*[0-9])(?:{SYMBOL}{{20,}}|(?<={SYMBOL}=){SYMBOL}{{16,}})(?:=+(?!{SYMBOL}))?"
# Encoding, the strings it fits, its characters in order.
ENCODINGS = (
    ("hex", "^[0-9a-f]+$|^[0-9A-F]+$", "0123456789abcdef"),
    ("base32", "^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base64", ".", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
# Where a string changes between letters and digits or a capital follows a small
# letter, and how often that happens in ordinary names with numbers, per character.
CHANGE = "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"
CHANGE_RATE = 0.12
# Where a string with letters of both cases could go on in either of two ways.
CHOICE = "(?<=[A-Z])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z0-9])|(?<=[0-9])(?=[A-Za-z])"
# Letters that are about equally common in text, and the share of each one.
LETTER_SHARES = (("aeinorst", 0.08), ("cdhlmu", 0.038), ("bfgkpvwy", 0.014), ("jqxz", 0.005))
# Strings drawn from fewer characters than all 62 letters and digits.
SMALL_ALPHABETS = (("^(?:[0-9a-f]*|[0-9A-F]*)$", 16), ("^[A-Z2-7]*$", 32), ("^(?:[0-9a-z]*|[0-9A-Z]*)$", 36))
# The tests, and the range of standard scores over which ordinary text is taken to be spread evenly.
TESTS = ("chi2", "runs", "serial")
SPREAD = 10.0
# Parts of long texts: this many characters, then up to one that no secret holds, or a space within plain words.
PART_CHARS = 4000
PART = rf"""(?s).{{{PART_CHARS}}}.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<=[^:=\x20"'])\x20(?=[^:=\x20"']))|.+"""
SPAN = "array<struct<start:int,end:int,value:string>>"


def located(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches with their places in code points, as ``SPAN``.

    The text is cut at the matches; lengths of the pieces before one add up to its place.
    """
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    empty = F.expr(f"CAST(array() AS {SPAN})")
    found = F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def ordinary_chance(solid: Column) -> Column:
    """log10 of an upper bound on the chance that ordinary text looks as random as these letters and digits.

    The bound is the likelihood of the string as ordinary text over that as a
    random one: by Markov's inequality ordinary text gets a ratio this small
    no more often. The smallest alphabet that fits is taken, so the bound is
    multiplied by the number of alphabets.
    """
    places = lambda pattern: F.length(F.regexp_replace(solid, pattern, " ")) - F.length(solid)
    used = lambda chars: F.length(solid) - F.length(F.translate(F.lower(solid), chars, ""))
    size = F.coalesce(*[F.when(solid.rlike(pattern), F.lit(k)) for pattern, k in SMALL_ALPHABETS], F.lit(62))

    def bound(size: Column, changes: Column) -> Column:
        text = changes * math.log10(CHANGE_RATE) + (F.length(solid) - 1 - changes) * math.log10(1 - CHANGE_RATE) - used("0123456789")
        for letters, share in LETTER_SHARES:
            text += used(letters) * math.log10(share)
        text -= F.when(size == 62, places(CHOICE) * math.log10(2)).otherwise(0.0)
        return F.least(text + F.length(solid) * F.log10(size) + math.log10(len(SMALL_ALPHABETS) + 1), F.lit(0.0))

    return F.element_at(F.transform(F.array(F.struct(size.alias("size"), places(CHANGE).alias("changes"))), lambda s: bound(s["size"], s["changes"])), 1)


def battery(value: Column) -> Column:
    """``struct<encoding, chi2, runs, serial, ordinary>`` of one string.

    ``chi2``, ``runs`` and ``serial`` are standard scores of the three tests if
    the string is random. ``ordinary`` is its ``ordinary_chance``.
    """
    fits = [(name, value.rlike(pattern), alphabet) for name, pattern, alphabet in ENCODINGS]
    encoding = F.coalesce(*[F.when(fit, F.lit(name)) for name, fit, _ in fits])
    alphabet = F.coalesce(*[F.when(fit, F.lit(chars)) for _, fit, chars in fits])
    bare = F.regexp_replace(F.translate(value, "-_", "+/"), "=+$", "")
    cased = F.when(encoding == "hex", F.lower(bare)).otherwise(bare)
    codes = F.transform(F.split(cased, ""), lambda c: F.instr(alphabet, c).cast("double"))
    ordinary = F.element_at(F.transform(F.array(F.translate(bare, "+/", "")), ordinary_chance), 1)

    def measure(x: Column, k: Column) -> Column:
        n = F.size(x).cast("double")
        pairs = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        total = lambda of: F.aggregate(pairs, F.lit(0.0), lambda s, p: s + of(p))
        # A character met for the r-th time adds 2r - 1 to the sum of squared counts.
        squares = F.aggregate(F.array_sort(x), F.struct(F.lit(-1.0).alias("last"), F.lit(0.0).alias("met"), F.lit(0.0).alias("sum")),
                              lambda s, c: next_square(s, c), lambda s: s["sum"])
        chi2 = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        crossings = total(lambda p: F.when((p["a"] > k / 2) != (p["b"] > k / 2), 1.0).otherwise(0.0))
        runs = (2 * crossings - (n - 1)) / F.sqrt(n - 1)
        serial = total(lambda p: (p["a"] - (k + 1) / 2) * (p["b"] - (k + 1) / 2)) / ((k * k - 1) / 12) / F.sqrt(n - 1)
        return F.struct(encoding.alias("encoding"), chi2.alias("chi2"), runs.alias("runs"), serial.alias("serial"), ordinary.alias("ordinary"))

    # One-element arrays let later steps use a computed value without computing it again.
    inputs = F.array(F.struct(codes.alias("x"), F.length(alphabet).cast("double").alias("k")))
    return F.element_at(F.transform(inputs, lambda i: measure(i["x"], i["k"])), 1)


def next_square(state: Column, code: Column) -> Column:
    met = F.when(state["last"] == code, state["met"] + 1).otherwise(1.0)
    return F.struct(code.alias("last"), met.alias("met"), (state["sum"] + 2 * met - 1).alias("sum"))


def parts(text: Column) -> Column:
    """``array<struct<start, text>>``: the text, cut into parts such that every secret lies in one."""
    cut = F.regexp_extract_all(text, F.lit(PART), F.lit(0))
    begun = F.aggregate(cut, F.expr("named_struct('at', 0, 'found', CAST(array() AS array<struct<start:int,text:string>>))"),
                        lambda s, p: F.struct((s["at"] + F.length(p)).alias("at"),
                                              F.array_append(s["found"], F.struct(s["at"].alias("start"), p.alias("text"))).alias("found")),
                        lambda s: s["found"])
    return F.when(F.length(text) > PART_CHARS, begun).otherwise(F.array(F.struct(F.lit(0).alias("start"), text.alias("text"))))


def scan(text: Column) -> Column:
    """For each of a text's parts ``struct<known, tested>``: spans ``struct<start, kind, end>`` of known
    kinds in order, and all tested strings with their battery."""
    def scanned(part: Column) -> Column:
        def of_kind(kind: int, pattern: str, group: int, least: int) -> Column:
            long_enough = F.filter(located(part["text"], pattern), lambda s: F.length(F.regexp_extract(s["value"], pattern, group)) >= least)
            return F.transform(long_enough, lambda s: F.struct(
                (part["start"] + s["start"]).alias("start"), F.lit(kind).alias("kind"), (part["start"] + s["end"]).alias("end")))

        known = [of_kind(kind, *rule) for kind, (_, *rule) in enumerate(KNOWN)]
        tested = F.transform(located(part["text"], CANDIDATE), lambda s: F.struct(
            (part["start"] + s["start"]).alias("start"), (part["start"] + s["end"]).alias("end"), battery(s["value"]).alias("tests")))
        return F.struct(F.array_sort(F.concat(*known)).alias("known"), tested.alias("tested"))

    return F.transform(parts(F.coalesce(text, F.lit(""))), scanned)


def chance(tests: Column, used: tuple[str, ...] = TESTS) -> Column:
    """log10 of the bound on the chance that ordinary text looks as random, rounded up to a tenth, at least -40.

    Adds to ``ordinary`` the log density ratio of each statistic in ``used``.
    """
    total = tests["ordinary"]
    for name in used:
        total += tests[name] * tests[name] / (2 * math.log(10)) + math.log10(math.sqrt(2 * math.pi) / SPREAD)
    return F.greatest(F.least(F.ceil(total * 10) / 10, F.lit(0.0)), F.lit(-40.0)).cast("double")


def cut_off(scanned: DataFrame, false_share: float) -> float:
    """The largest log10 probability to report, by Benjamini and Hochberg over every tested string.

    ``scanned`` has a text's `scan` in the column ``parts``. As `chance` is rounded, the procedure runs on at
    most 401 counts. Without a string to report it is minus infinity.
    """
    tested = scanned.select(F.explode("parts.tested").alias("tested")).select(F.inline("tested"))
    counts = tested.groupBy(chance(F.col("tests")).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.orderBy("p"))
    everything = F.sum("n").over(Window.partitionBy())
    ranked = counts.select("p", (so_far / everything).alias("share"))
    found = ranked.where(F.col("p") <= F.log10(F.col("share") * false_share)).agg(F.max("p")).first()[0]
    return -math.inf if found is None else found


def all_spans(known: Column, tested: Column, cut: float) -> Column:
    """Known spans and the random strings that lie in none of them, by start, then kind."""
    found = F.filter(tested, lambda t: (chance(t["tests"]) <= F.lit(cut))
                     & ~F.exists(known, lambda k: (k["start"] <= t["start"]) & (t["end"] <= k["end"])))
    return F.array_sort(F.concat(known, F.transform(found, lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(KNOWN)).alias("kind"), t["end"].alias("end")))))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """``(doc_id, known, spans)``: where each text holds secrets, in code points, ends exclusive.

    ``known`` lists the spans of known kinds, ``spans`` also the random strings
    outside them. NULL and empty texts have none. Other columns are ignored.
    """
    scanned = materialize(docs.select("doc_id", scan(F.col("text")).alias("parts")))
    cut = cut_off(scanned, false_share)
    return scanned.select("doc_id", F.flatten("parts.known").alias("known"),
                          F.flatten(F.transform("parts", lambda p: all_spans(p["known"], p["tested"], cut))).alias("spans"))


def redact(docs: DataFrame, mark: str = "[SECRET]", false_share: float = 0.01) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and other columns stay."""
    scanned = scan(F.col("text"))
    cut = cut_off(docs.select(scanned.alias("parts")), false_share)

    def masked(part: Column, found: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            start, end = span["start"] - part["start"], span["end"] - part["start"]
            gap = F.substring(part["text"], state["at"] + 1, F.greatest(start - state["at"], F.lit(0)))
            piece = F.when(start >= state["at"], F.concat(gap, F.lit(mark))).otherwise("")
            return F.struct(F.greatest(state["at"], end).alias("at"), F.array_append(state["out"], piece).alias("out"))

        return F.aggregate(all_spans(found["known"], found["tested"], cut), F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("out")),
                           step, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(part["text"], s["at"] + 1, F.length(part["text"]))))

    return docs.withColumn("text", F.when(F.col("text").isNotNull(), F.array_join(F.zip_with(parts(F.col("text")), scanned, masked), "")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts per known kind, a digest of their spans, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("known", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
