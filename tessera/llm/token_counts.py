"""Count the tokens of texts under a unigram vocabulary without building the tokens."""

from __future__ import annotations

import os

import ahocorasick
from pyspark.sql import DataFrame

from tessera.llm.texts import map_texts

SPACE = "▁"  # marks the space before a word in vocabularies
UNKNOWN_PENALTY = 10.0


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model file with their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def build_matcher(pieces: list[tuple[str, float]]) -> ahocorasick.Automaton:
    """Automaton that yields (length, score) of every piece that ends at a position, longest first."""
    matcher = ahocorasick.Automaton()
    for piece, score in pieces:
        matcher.add_word(piece, (len(piece), score))
    matcher.make_automaton()
    return matcher


def count_word(word: str, matcher: ahocorasick.Automaton, unknown: float) -> int:
    """Number of pieces in the segmentation of `word` with the highest total score.

    For each end the best score, the piece count and whether the last piece is unknown are carried
    on. Of equal scores the longest last piece wins. A character that is no piece has the
    score `unknown`; a run of them counts as one piece.
    """
    n = len(word)
    best, counts, lost = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
    matches: list[list] = [[] for _ in range(n + 1)]
    for end, piece in matcher.iter(word):
        matches[end + 1].append(piece)
    for end in range(1, n + 1):
        top, count, unk = None, 0, False
        size = 0
        for size, score in matches[end]:
            total = best[end - size] + score
            if top is None or total > top:
                top, count = total, counts[end - size] + 1
        if size != 1 and (top is None or best[end - 1] + unknown > top):
            top, count, unk = best[end - 1] + unknown, counts[end - 1] + (not lost[end - 1]), True
        best[end], counts[end], lost[end] = top, count, unk
    return counts[n]


def count_tokens(docs: DataFrame, model_file: str | None = None, remembered: int = 400_000) -> DataFrame:
    """Tokens in each whole text: (doc_id, n_tokens).

    Pieces never cross a space, so words are counted one by one, and each task remembers the counts of
    up to `remembered` words. `model_file` is a SentencePiece model whose pieces and scores are
    taken as a unigram vocabulary (by default the one in the folder TOKENIZER_DIR). NULL and empty
    texts have no tokens.
    """
    pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    kept: dict = {}  # per task: the matcher and the counts so far

    def batch(texts: list) -> dict:
        if not kept:
            kept.update(matcher=build_matcher(shared.value), words={})
        matcher, words, out = kept["matcher"], kept["words"], []
        for text in texts:
            total = 0
            if text:
                text = text.replace(SPACE, " ")
                for word in text.removeprefix(" ").split(" "):
                    n = words.get(word)
                    if n is None:
                        if len(words) >= remembered:
                            words.clear()
                        n = words[word] = count_word(SPACE + word, matcher, unknown)
                    total += n
            out.append(total)
        return {"n_tokens": out}

    return map_texts(docs, ["doc_id"], batch, {"n_tokens": "long"})
