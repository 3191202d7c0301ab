"""Identify languages with bit-sliced Bloom filters of character n-grams."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import bounded_sample, chunks, code_points, map_texts, segment_sums

HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
SPACE = 32


def letter_table() -> np.ndarray:
    """True for each code point that is a letter."""
    return np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def trigrams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every three successive characters of the lower-cased texts as one number, and texts' bounds.

    Characters other than letters count as spaces. Sequences with two spaces in a row are 0.
    """
    points, ends = code_points([f" {t.lower()} " for t in texts])
    known = letters[points]
    points = np.where(known, points, SPACE).astype(np.uint64)
    gap = ~known[1:] & ~known[:-1]
    grams = np.zeros(len(points), np.uint64)
    if len(points) > 2:
        grams[:-2] = np.where(gap[1:] | gap[:-1], 0, points[:-2] | points[1:-1] << np.uint64(21)
                              | points[2:] << np.uint64(42))
    return grams, ends


def slots(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    mixed = grams ^ (grams >> np.uint64(29))
    return [((mixed * h) >> np.uint64(64 - bits)).astype(np.int64) for h in HASHES]


@dataclass
class LanguageModel:
    """`table[w][slot]` has bit l set if language 64 w + l has an n-gram with that slot."""

    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray
    usual: np.ndarray
    letters: np.ndarray
    bits: int

    def shares(self, texts: list[str]) -> np.ndarray:
        """Per text and language, the share of n-grams the language has, against its usual share.

        An n-gram that a language lacks still passes its filter at the filter's false rate f, so
        h hits among n mean (h - f n) / (1 - f) true ones.
        """
        grams, ends = trigrams(texts, self.letters)
        places = slots(grams, self.bits)
        n = segment_sums(grams != 0, ends)
        out = np.zeros((len(texts), len(self.languages)))
        for word in range(len(self.table)):
            masks = self.table[word][places[0]] & self.table[word][places[1]] & self.table[word][places[2]]
            masks[grams == 0] = 0
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                hits = segment_sums((masks >> np.uint64(i % 64)) & np.uint64(1), ends)
                f = self.false_rate[i]
                out[:, i] = np.maximum(0, hits - f * n) / (1 - f) / np.maximum(n, 1) / self.usual[i]
        return out


def fit(docs: DataFrame, fit_rows: int = 20_000, grams_per_language: int = 2_000, bits: int = 18) -> LanguageModel:
    """Learn each language's most frequent n-grams from (text, lang) of about `fit_rows` rows.

    Rows without text or lang are not used. Only sums per n-gram and language are shuffled, and
    only `grams_per_language` of them per language reach the driver.
    """
    letters = letter_table()
    rows = bounded_sample(docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang"),
                          "doc_id", fit_rows)

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for lang in sorted(set(langs)):
                own = list(texts[langs == lang])
                for a, b in chunks(own):
                    grams, n = np.unique(trigrams(own[a:b], letters)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"])

    counts = (rows.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
              .where("gram <> 0").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    kept = (counts.withColumn("place", F.row_number().over(best))
            .withColumn("all", F.sum("n").over(Window.partitionBy("lang")))
            .where(F.col("place") <= grams_per_language).select("lang", "gram", "n", "all").toPandas())
    languages = sorted(kept["lang"].unique())
    table = np.zeros((max(1, -(-len(languages) // 64)), 1 << bits), np.uint64)
    false_rate, usual = np.zeros(len(languages)), np.ones(len(languages))
    for i, lang in enumerate(languages):
        own = kept[kept["lang"] == lang]
        bit = np.uint64(1 << (i % 64))
        for places in slots(own["gram"].to_numpy().astype(np.uint64), bits):
            table[i // 64][places] |= bit
        false_rate[i] = np.mean((table[i // 64] & bit) != 0) ** len(HASHES)
        usual[i] = own["n"].sum() / own["all"].iloc[0]
    return LanguageModel(languages, table, false_rate, usual, letters, bits)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each whole text: (doc_id, lang_pred, score).

    `lang_pred` is a learned language, the first in order on ties, or "und" for a text that is
    NULL or has no letter (score 0). `score` is the winner's part of all languages' shares.
    A repeated row is judged and returned again.
    """
    def batch(texts: list) -> dict:
        preds, scores = [], []
        for a, b in chunks(texts):
            own = [t or "" for t in texts[a:b]]
            if not model.languages:
                preds += ["und"] * len(own)
                scores += [0.0] * len(own)
                continue
            shares = model.shares(own)
            best = shares.argmax(axis=1)
            total = shares.sum(axis=1)
            for text, i, share, every in zip(own, best, shares.max(axis=1), total):
                # Text with a letter always has a language; without any known n-gram it is a guess.
                lettered = every > 0 or any(c.isalpha() for c in text)
                preds.append(model.languages[i] if lettered else "und")
                scores.append(min(1.0, share / every) if every > 0 else 0.0)
        return {"lang_pred": preds, "score": scores}

    return map_texts(docs, ["doc_id"], batch, {"lang_pred": "string", "score": "double"})
