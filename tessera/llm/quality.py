"""Score documents by labelling each line good or bad with a linear-chain conditional random field."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import (bounded_sample, chunks, code_points, fit_logistic, map_texts, segment_sums,
                               word_hashes)

# Character kinds whose shares describe a line; letters are told apart by case.
KINDS = ("upper", "digit", "space", "stop", "shout", "quote", "symbol")
N_FEATURES = len(KINDS) + 4


def kind_table() -> np.ndarray:
    """Kind of each code point below 65536: index in KINDS, or 99 for other letters."""
    def kind(c: str) -> int:
        if c.isupper():
            return 0
        if c.isalpha():
            return 99
        if c.isdigit():
            return 1
        if c.isspace():
            return 2
        return 3 if c in ".,;:" else 4 if c in "!?" else 5 if c in "'\"()-’«»“”" else 6
    return np.array([kind(chr(i)) for i in range(1 << 16)], np.uint8)


def line_features(texts: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, lengths, first): a row per line, its characters, and each text's first line.

    Every text has at least one line, which may be empty.
    """
    points, ends = code_points([t + "\n" for t in texts])
    breaks = np.flatnonzero(points == 10) + 1
    bounds = np.concatenate(([0], breaks))
    lengths = np.diff(bounds) - 1
    kind = kinds[np.minimum(points, 0xFFFF)]
    size = np.maximum(lengths, 1)
    # Roots spread out small shares: one mark per word is already unlike prose.
    columns = [np.sqrt(segment_sums(kind == k, bounds) / size) for k in range(len(KINDS))]
    words = segment_sums(kind == 2, bounds)
    hashes, starts = word_hashes(points, kind == 2)
    again = np.zeros(len(points), bool)
    for back in (1, 2):  # words that repeat the last one or the one before
        again[starts[back:][hashes[back:] == hashes[:-back]]] = True
    columns += [np.sqrt(segment_sums(again, bounds) / np.maximum(words, 1)),
                np.log1p(lengths) / 5, np.minimum(lengths / np.maximum(words, 1), 50) / 10, lengths == 0]
    return np.column_stack(columns).astype(float), lengths, np.searchsorted(bounds[:-1], ends)


def with_neighbours(lines: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Features of each line, the line before and the line after (zeros at a text's ends), and 1."""
    before, after = np.zeros_like(lines), np.zeros_like(lines)
    before[1:], after[:-1] = lines[:-1], lines[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([lines, before, after, np.ones((len(lines), 1))])


def marginals(odds: np.ndarray, first: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """P(line is good) by the forward-backward algorithm, for all texts side by side.

    `odds` are log-odds from a line's features; `stay[a, b]` is the chance that a line of state a
    is followed by one of state b (0 bad, 1 good), relative to b's share of lines.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    start, counts = first[:-1][order], counts[order]
    local = np.column_stack([np.ones(len(odds)), np.exp(np.clip(odds, -30, 30))])
    local /= local.sum(axis=1, keepdims=True)
    forward, backward = local.copy(), np.ones_like(local)
    for t in range(1, counts[0] if len(counts) else 0):
        at = start[:np.searchsorted(-counts, -t, "left")] + t
        step = (forward[at - 1] @ stay) * local[at]
        forward[at] = step / step.sum(axis=1, keepdims=True)
    for t in range(1, counts[0] if len(counts) else 0):
        rows = np.searchsorted(-counts, -t, "left")
        at = start[:rows] + counts[:rows] - 1 - t
        step = (backward[at + 1] * local[at + 1]) @ stay.T
        backward[at] = step / step.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


@dataclass
class LineModel:
    weights: np.ndarray
    stay: np.ndarray
    scale: np.ndarray  # document log-odds: scale[0] + scale[1] * share of good text
    kinds: np.ndarray

    def good_share(self, lines: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Expected share of each text's characters that stand in good lines."""
        good = marginals(with_neighbours(lines, first) @ self.weights, first, self.stay)
        weight = lengths + 1.0
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])

    def scores(self, texts: list[str]) -> np.ndarray:
        share = self.good_share(*line_features(texts, self.kinds))
        return 1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * share)))


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = 4_000, fit_lines: int = 2_000,
        rounds: int = 3) -> LineModel:
    """Learn from about `fit_rows` labelled documents (doc_id, quality 0 or 1) of up to `fit_lines` lines.

    Only whole documents are labelled. At first every line has its document's label; then lines of
    bad documents that look good to the model are relabelled, `rounds` times. Weights of the
    features and of the transitions are fitted piece by piece.
    """
    kinds = kind_table()
    sample = bounded_sample(labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
                            .groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality")), "doc_id", fit_rows)
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def describe(texts: list) -> dict:
        made = [line_features([t], kinds) for t in texts]
        return {"lines": [f.ravel() for f, _, _ in made], "lengths": [n for _, n, _ in made]}

    found = map_texts(rows, ["quality"], describe, {"lines": "array<double>", "lengths": "array<long>"})
    found = found.where(F.size("lengths") <= fit_lines).toPandas()
    if found["quality"].nunique() < 2:  # nothing to tell apart: score every text by the share of its label
        rate = found["quality"].mean() if len(found) else 0.5
        return LineModel(np.zeros(3 * N_FEATURES + 1), np.ones((2, 2)), np.array([6 * rate - 3, 0.0]), kinds)
    lines = np.concatenate(found["lines"].to_list()).reshape(-1, N_FEATURES)
    lengths = np.concatenate(found["lengths"].to_list())
    counts = found["lengths"].map(len).to_numpy()
    first = np.concatenate(([0], np.cumsum(counts)))
    label = found["quality"].to_numpy()
    x, y = with_neighbours(lines, first), np.repeat(label, counts)
    inside = np.ones(len(y), bool)
    inside[first[:-1]] = False
    for i in range(rounds):
        weights = fit_logistic(x, y)
        pairs = np.ones((2, 2))
        now = y[inside].astype(int)
        was = y[np.flatnonzero(inside) - 1].astype(int)
        np.add.at(pairs, (was, now), 1)
        share = np.bincount(y.astype(int), minlength=2) + 1.0
        stay = pairs / pairs.sum(axis=1, keepdims=True) / (share / share.sum())
        if i < rounds - 1:
            odds = x @ weights
            worst = np.repeat(np.minimum.reduceat(odds, first[:-1]), counts)
            y = np.where((np.repeat(label, counts) == 0) & ((odds <= 0) | (odds == worst)), 0.0, 1.0)
    model = LineModel(weights, stay, np.array([0.0, 1.0]), kinds)
    share = model.good_share(lines, lengths, first)
    model.scale = fit_logistic(np.column_stack([np.ones(len(share)), share]), label, ridge=0.01)
    return model


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """Quality of each whole text: (doc_id, score), 0 to 1.

    NULL and empty texts count as one empty line. Repeated rows are scored alike.
    """
    def batch(texts: list) -> dict:
        return {"score": np.concatenate([model.scores([t or "" for t in texts[a:b]])
                                         for a, b in chunks(texts)] or [np.zeros(0)])}

    return map_texts(docs, ["doc_id"], batch, {"score": "double"})
