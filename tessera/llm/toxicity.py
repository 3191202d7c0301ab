"""Score documents for toxic language after undoing disguised spellings."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import bounded_sample, chunks, code_points, fit_logistic, map_texts, text_slices

LETTERS = "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = len(LETTERS) + 2  # 0 is a word's edge, the last stands for every other letter
# Letters that a character may stand for in a disguised word.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
FILLERS = set("*.-_~^'")
EDGES = ".,;:!?\"'()[]{}<>#%&*$|+-_/\\~^=`«»“”’…"
SINGLE = r"(?:[^\W_]|[@$!|+€(])"
SPACED = re.compile(rf"(?<![^\W_]){SINGLE}(?:[\s._*-]+{SINGLE}){{2,}}(?![^\W_])")
DISGUISED = re.compile(r"[a-z0-9@$!|+€(*.\-_~^']{3,}")
REPEATED = re.compile(r"([*.\-_~^'])[*.\-_~^']+|(.)\2{2,}")


def symbol_table() -> np.ndarray:
    """Symbol of each code point below 65536 for the character model."""
    return np.array([LETTERS.find(chr(i)) + 1 or (SYMBOLS - 1 if chr(i).isalpha() else 0)
                     for i in range(1 << 16)], np.int64)


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other in all texts: array [first, second, third].

    Each task adds up its own texts; what is shuffled is a row per task and sequence.
    """
    symbols = symbol_table()

    def count(batches):
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in text_slices(batches, "text"):
            texts = [t for t in batch.column("text").to_pylist() if t]
            for a, b in chunks(texts):
                points, _ = code_points([t.lower() + "  " for t in texts[a:b]])
                s = symbols[np.minimum(points, 0xFFFF)]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["sequence", "n"])

    rows = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "sequence long, n long")
            .groupBy("sequence").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(SYMBOLS ** 3)
    counts[rows["sequence"].to_numpy(np.int64)] = rows["n"]
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def surprise(counts: np.ndarray) -> np.ndarray:
    """Minus log of P(third | first, second), smoothed by P(third | second)."""
    pair = counts.sum(axis=0) + 0.1
    pair /= pair.sum(axis=1, keepdims=True)
    return -np.log((counts + 5 * pair) / (counts.sum(axis=2, keepdims=True) + 5))


def restore(token: str, cost: np.ndarray) -> str:
    """The likeliest word behind a disguised token, or words if it has spaces.

    Viterbi search over the letters each character may stand for. A state is the last two
    letters. A filler, or a letter that repeats the last one, may also be left out at a small cost.
    A space may be a word's end or nothing.
    """
    # What was read so far is a chain of (chain before, letter), so that long tokens take linear time.
    states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for char in token:
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        options = DISGUISES.get(char, "" if char in FILLERS or char == " " else char)
        for (a, b), (so_far, word) in states.items():
            moves = [((b, s), so_far + cost[a, b, s] + (c != char), (word, c))
                     for c in options for s in (LETTERS.find(c) + 1 or SYMBOLS - 1,)]
            if char == " ":
                moves = [((a, b), so_far, word), ((b, 0), so_far + cost[a, b, 0], (word, " "))]
            elif char in FILLERS or (word and word[1] in options):
                moves.append(((a, b), so_far + (2.0 if char in LETTERS else 0.5), word))
            for state, total, made in moves:
                if state not in reached or total < reached[state][0]:
                    reached[state] = (total, made)
        states = reached
    word = min(((total + cost[a, b, 0], word) for (a, b), (total, word) in states.items()), key=lambda x: x[0])[1]
    letters = []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters))


def shortened(token: str) -> str:
    """`token` with one filler for several in a row, and two of any other character for more."""
    return REPEATED.sub(lambda m: m[1] or m[2] * 2, token)


def readings(token: str) -> set[str]:
    """`token` without the punctuation around it, and with such of it as may stand for letters."""
    core = token.strip(EDGES)
    if not core:
        return {token}
    start = token.index(core)
    end = start + len(core)
    before = [i for i in range(start) if token[i] in DISGUISES]
    after = [i + 1 for i in range(end, len(token)) if token[i] in DISGUISES]
    # On each side: none, up to the nearest and up to the furthest of them.
    return {token[i:j] for i in (start, *before[:1], *before[-1:]) for j in (end, *after[:1], *after[-1:])}


def terms(text: str, cost: np.ndarray, known: dict[str, str]) -> set[str]:
    """Distinct lower-case words of a text, disguised ones restored. `known` remembers restorations."""
    text = text.lower()
    words, odd = set(), set()
    for token in set(text.split()):
        for reading in (token,) if token.isalpha() else readings(shortened(token)):
            (words if reading.isalpha() else odd).add(reading)
    odd = {t for t in odd if any(map(str.isalpha, t)) and DISGUISED.fullmatch(t)}
    for run in SPACED.finditer(text):
        single = re.findall(SINGLE, run[0])
        if any(map(str.isalpha, single)):
            odd.update(("".join(single), " ".join(single)))
    for c in LETTERS:
        if c * 3 in text:
            odd.update(shortened(w) for w in words if c * 3 in w)
    for token in odd:
        if token not in known:
            if len(known) > 100_000:
                known.clear()
            known[token] = restore(token, cost)
        words.update(known[token].split())
    return words


def features(words: set[str]) -> set[str]:
    """Words and their first 4 to 6 letters, which inflected forms share."""
    found = set(words)
    for n in (4, 5, 6):
        found.update([w[:n] + "*" for w in words if len(w) > n])
    return found


@dataclass
class ToxicityModel:
    """`evidence` has the chance that a document with a term is toxic; `otherwise` is that of documents without any.

    `weights` turn a document's signs into log-odds; see `signs`.
    """

    cost: np.ndarray
    evidence: dict[str, float]
    otherwise: float
    weights: np.ndarray

    def signs(self, text: str | None, known: dict[str, str]) -> list[float]:
        """1, log-odds of the most telling word, log number of telling words and of all; [] without telling words.

        A long text may hold a word that looks like an insult by accident, but seldom several.
        """
        words = terms(text, self.cost, known) if text else set()
        telling = features(words) & self.evidence.keys()
        if not telling:
            return []
        chances = [max(self.evidence[f] for f in own) for w in words if (own := features({w}) & telling)]
        best = max(chances)
        return [1.0, math.log(best / (1 - best)), math.log(len(chances)), math.log(len(words))]

    def scores(self, texts: list, known: dict[str, str]) -> list[float]:
        found = [self.signs(t, known) for t in texts]
        return [max(self.otherwise, float(1 / (1 + np.exp(-self.weights @ s)))) if s else self.otherwise for s in found]


def fit(docs: DataFrame, labels: DataFrame, corpus: DataFrame, fit_rows: int = 12_000,
        least_chance: float = 0.8) -> ToxicityModel:
    """Learn telling terms from about `fit_rows` labelled documents (doc_id, toxic 0 or 1).

    The character model is counted over all of `corpus`. A term tells if at
    least `least_chance` of the documents with it are toxic, and so many that chance would not do
    this for any of the terms tested.
    Copies of one document prove little: with shares p of the toxic documents that have a term in
    each group of alike ones, they count as 1 / sum(p * p) documents.
    How much telling words say together, given the text's length, is fitted on the same documents.
    """
    cost = surprise(character_counts(corpus))
    sample = bounded_sample(labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
                            .groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id", fit_rows).cache()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, total = sizes.get(1, 0), sum(sizes.values())
    rows = docs.where("text IS NOT NULL").select("doc_id", "text")
    if not toxic or toxic == total:
        return ToxicityModel(cost, {}, toxic / total if total else 0.0, np.zeros(4))

    def count(only: frozenset | None):
        def run(batches):
            known: dict[str, str] = {}
            for batch in text_slices(batches, "text", 1 << 19):  # most terms of a text are a key of their own here
                n: Counter = Counter()
                for text in batch.column("text").to_pylist():
                    words = terms(text, cost, known)
                    # Copies mostly share the smallest hash among their words.
                    alike = min((crc32(w.encode("utf-8", "replace")) for w in words), default=0) if only is None else 0
                    found = features(words)
                    n.update((f, alike) for f in (found if only is None else found & only))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f for f, _ in n], pa.string()), pa.array([g for _, g in n], pa.int64()),
                     pa.array(list(n.values()), pa.int64())], names=["term", "alike", "n"])
        return run

    def counted(value: int, only: frozenset | None):
        texts = rows.join(F.broadcast(sample.where(F.col("toxic") == value)), "doc_id").select("text")
        return (texts.mapInArrow(count(only), "term string, alike long, n long")
                .groupBy("term", "alike").agg(F.sum("n").alias("n")).groupBy("term")
                .agg(F.sum("n").alias("n"), (F.sum("n") ** 2 / F.sum(F.col("n") ** 2)).alias("apart")))

    tested = counted(1, None).where("apart >= 2.5").toPandas()
    good = {r["term"]: r["n"] for r in counted(0, frozenset(tested["term"])).toLocalIterator()}
    base, needed = toxic / total, math.log(len(tested) + 1) + 1
    evidence = {}
    for term, k, apart in tested.itertuples(index=False):
        n = k + good.get(term, 0)
        chance = (k + base) / (n + 1)
        # Log-likelihood gained by giving documents with this term a rate of their own.
        gain = k * math.log(k / n / base) + (n - k) * math.log(max(1 - k / n, 1e-12) / (1 - base))
        if chance >= least_chance and gain * apart / k >= needed:
            evidence[term] = chance
    model = ToxicityModel(cost, evidence, base / 10, np.zeros(4))

    remembered: dict[str, str] = {}  # each task has its own

    def describe(texts: list) -> dict:
        return {"signs": [model.signs(t, remembered) for t in texts]}

    found = (map_texts(rows.join(F.broadcast(sample), "doc_id"), ["toxic"], describe, {"signs": "array<double>"})
             .where(F.size("signs") > 0).toPandas())
    sample.unpersist()
    if len(found):
        model.weights = fit_logistic(np.stack(found["signs"]), found["toxic"].to_numpy(float), ridge=0.1)
    return model


def score(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Toxicity of each whole text beside the columns `keep`: `score`, 0 to 1.

    NULL and empty texts have the lowest score.
    """
    remembered: dict[str, str] = {}  # each task has its own
    return map_texts(docs, list(keep), lambda texts: {"score": model.scores(texts, remembered)}, {"score": "double"})
