"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton is built over a small sample of labelled
text. A document is then read once per language and cut greedily into the
longest phrases that occur somewhere in that language's sample. Text of the
same language needs few long phrases, other text many short ones; phrases
times the bits that name a place in the sample, per character, estimate the
cross entropy between the two (Ziv and Merhav, 1993). The lowest wins.

Only the transitions that exist are stored: the rows of all states lie over one
another in one array, each moved until its entries fall on free places, so a
language of thousands of characters takes a few megabytes. A character without a
transition starts a new phrase. Texts are cut into blocks of ``BLOCK``
characters that advance side by side as one vector; a cut can only end a
phrase early, for every language alike.
"""

from __future__ import annotations

import functools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.common import code_points, fold, lower_case_points, read_table

UNKNOWN = "und"
GAP, FOREIGN = 0, 1                  # symbols: between words; a letter that no sample holds
BLOCK = 256
BLOCKS_PER_STEP = 8192
MOST_TRIES = 1000                    # places tried for a state's row before the array grows
# The training sample: documents per language, characters of each, and an
# upper bound for all languages together, which bounds what is broadcast.
SAMPLE_DOCS = 80
PASSAGE_CHARS = 320
TOTAL_CHARS = 2_000_000
MOST_LANGUAGES = 500


def letters(text: str) -> np.ndarray:
    """Lower-case code points of the letters, runs of anything else as a single 0."""
    points = lower_case_points()[code_points(text)]
    kept = points != 0
    kept[1:] |= points[:-1] != 0
    return points[kept]


def has_letter(read: np.ndarray) -> bool:
    """Whether ``letters`` found more than accents and other marks."""
    table = lower_case_points("L")
    return bool(table[read[:64]].any() or table[read[64:]].any())


class Table(NamedTuple):
    """Transitions of an automaton: that of state s for a symbol c lies at ``place[s] + c`` if ``owner`` there is s."""
    place: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    start: np.ndarray                # state after a new phrase's first symbol


def automaton(sample: np.ndarray, symbols: int) -> Table:
    """The suffix automaton of ``sample``. In state 0 no phrase is open: any symbol starts one from there."""
    step, link, length = [{}], [-1], [0]
    last = 0
    for symbol in sample.tolist():
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = step[at][symbol]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                twin = len(step)
                step.append(dict(step[old]))
                link.append(link[old])
                length.append(length[at] + 1)
                link[old] = link[new] = twin
                while at >= 0 and step[at].get(symbol) == old:
                    step[at][symbol] = twin
                    at = link[at]
        last = new
    start = np.zeros(symbols, np.int32)
    start[list(step[0])] = list(step[0].values())
    moves = sorted(((list(row), state) for state, row in enumerate(step) if state and row), key=lambda m: -len(m[0]))
    room = max(64, 4 * sum(len(row) for row, _ in moves))
    place = np.zeros(len(step), np.int32)
    taken, at = bytearray(room + symbols), 0
    for row, state in moves:                         # the fullest rows first, while there is room
        tries = 0
        while any(taken[at + symbol] for symbol in row):
            tries += 1
            at = (at + 40_507) % room
            if tries == MOST_TRIES:                  # the row goes behind all others
                at = len(taken)
                room = at + 1
                taken.extend(bytes(symbols))
        place[state] = at
        for symbol in row:
            taken[at + symbol] = 1
    owner, target = np.full(len(taken), -1, np.int32), np.zeros(len(taken), np.int32)
    for row, state in moves:
        at = place[state] + np.array(row)
        owner[at], target[at] = state, list(step[state].values())
    return Table(place, owner, target, start)


class Parser:
    """Counts phrases of texts against every language's sample."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = [letters(samples[lang]) for lang in self.languages]
        known = np.unique(np.concatenate([t[t != 0] for t in texts] or [np.zeros(0, np.uint32)]))
        self.symbol = np.full(0x110000, FOREIGN, np.int32)
        self.symbol[0] = GAP
        self.symbol[known] = np.arange(2, len(known) + 2)
        self.width = len(known) + 2
        self.tables = [automaton(self.symbol[t], self.width) for t in texts]
        self.bits = [math.log2(max(2, len(t))) for t in texts]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases (text x language) of texts given as ``letters`` arrays."""
        sizes = np.array([-(-len(t) // BLOCK) for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        blocks = np.full((len(owner), BLOCK), -1, np.int32)
        at = 0
        for text, size in zip(texts, sizes):
            blocks[at:at + size].reshape(-1)[:len(text)] = self.symbol[text]
            at += size
        found = np.zeros((len(texts), len(self.languages)))
        for lo in range(0, len(owner), BLOCKS_PER_STEP):
            part = np.ascontiguousarray(blocks[lo:lo + BLOCKS_PER_STEP].T)
            for k, table in enumerate(self.tables):
                found[:, k] += np.bincount(owner[lo:lo + BLOCKS_PER_STEP], self.parse(table, part), len(texts))
        return found

    def parse(self, table: Table, columns: np.ndarray) -> np.ndarray:
        """Phrases of each block; ``columns`` holds the blocks' n-th symbols together, -1 after an end."""
        state = np.zeros(columns.shape[1], np.int32)
        count = np.zeros(columns.shape[1], np.int32)
        for symbols in columns:
            ended = symbols < 0
            if ended.any():
                if ended.all():
                    break
                symbols = np.where(ended, GAP, symbols)
            at = table.place[state] + symbols
            goes_on = table.owner[at] == state
            state = np.where(goes_on, table.target[at], table.start[symbols])
            count += ~(goes_on | ended)
        return count

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each text and its share of the likelihood over all languages."""
        read = [letters(t or "") for t in texts]
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        cost = self.phrases(read) * np.array(self.bits)
        least = cost.min(axis=1, initial=np.inf)
        score = 1 / np.exp2(np.clip(least[:, None] - cost, -60, 0)).sum(axis=1).clip(1)
        best = cost.argmin(axis=1)
        spoken = [has_letter(t) for t in read]
        return ([self.languages[b] if s else UNKNOWN for b, s in zip(best, spoken)],
                [float(p) if s else 0.0 for p, s in zip(score, spoken)])


@functools.lru_cache(maxsize=2)
def parser_for(samples: tuple[tuple[str, str], ...]) -> Parser:
    """The parser of these (language, text) samples, built once per Python worker."""
    return Parser(dict(samples))


def sample_texts(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, passage_chars: int = PASSAGE_CHARS,
                 total_chars: int = TOTAL_CHARS) -> dict[str, str]:
    """Labelled text per language from ``(doc_id, text, lang)``: a bounded, repeatable sample.

    Of each language the ``sample_docs`` documents whose ids hash lowest give
    one passage of ``passage_chars`` characters each, from a place that the id
    decides. With so many languages that all samples together would exceed
    ``total_chars``, each one shrinks alike. The ``MOST_LANGUAGES`` commonest are learned.
    """
    rank = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    langs = [r.lang for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()]
    known = known.where(F.col("lang").isin(langs))
    sample_docs = min(sample_docs, -(-total_chars // (passage_chars * max(1, len(langs)))))
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(rank)).where(F.col("place") <= sample_docs)
    room = F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
    passages = known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "lang", "place", F.col("text").substr((F.pmod(F.xxhash64("doc_id"), room) + 1).cast("int"), F.lit(passage_chars)).alias("passage"))
    found: dict[str, list[str]] = {}
    for row in sorted(passages.collect(), key=lambda r: (r.place, r.passage)):
        found.setdefault(row.lang, []).append(row.passage)
    each = total_chars // max(1, len(found))
    return {lang: "\n".join(parts)[:each] for lang, parts in found.items() if any(letters("".join(parts)))}


def identify(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the samples' languages.

    NULL texts and texts without a letter get ``und`` and score 0. Ties go to
    the language that sorts first. Columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(samples.items())))

    def run(batches):
        parser = parser_for(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                langs, scores = parser.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", fold(F.col("doc_id"), 5) == 0)
    samples = sample_texts(docs.where("NOT held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), samples).drop("text")
