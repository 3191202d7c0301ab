"""Vector codes against a plain version that compares every part with every entry, on made-up vectors."""

import math

import numpy as np
import pytest

from tessera.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """(codes, errors, codebooks) by exhaustive search."""
    whole = np.floor(np.array(vectors) * 1024).astype(np.int64)
    width = whole.shape[1] // parts
    codes, errors, books = [], np.zeros(len(whole), np.int64), []
    for p in range(parts):
        x = whole[:, p * width:(p + 1) * width]
        book = x[:entries].copy()
        for turn in range(rounds + 1):
            distance = ((x[:, None] - book[None]) ** 2).sum(axis=2)
            own = distance.argmin(axis=1)
            if turn < rounds:
                for e in set(own.tolist()):
                    book[e] = x[own == e].sum(axis=0) // (own == e).sum()
        codes.append(own)
        errors += distance.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, books


@pytest.mark.parametrize("n, entries, spread", [(900, 40, 0.3), (300, 256, 0.001), (30, 256, 1.0)])
def test_codes_equal_an_exhaustive_search(spark, n, entries, spread):
    draw = np.random.default_rng(n)
    x = (draw.normal(size=(12, 16))[draw.integers(0, 12, n)] + draw.normal(scale=spread, size=(n, 16))).round(3)
    x[n // 2:n // 2 + 9] = x[0]  # repeated vectors
    odd = [(n, None), (n + 1, [math.nan] * 16), (n + 2, [None] + [1.0] * 15), (n + 3, [1.0] * 3), (n + 4, []), (None, [1.0] * 16),
           (n + 5, [math.inf] * 16)]
    rows = [(i, v.tolist(), i % 3 or None, i) for i, v in enumerate(x)] + [(i, v, 1, 0) for i, v in odd]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error int").repartition(5)
    found, books = vector_codes.compress(spark, vectors, entries=entries)
    got = vector_codes.with_label_error(found).orderBy("vec_id").collect()
    codes, errors, expected = plain_codes(x, 4, entries, 4)
    assert [tuple(r.code) for r in got] == [tuple(c) for c in codes.tolist()]
    assert [r.error for r in got] == errors.tolist()
    assert all((a == b).all() for a, b in zip(books, expected, strict=True))
    labels = np.arange(n) % 3
    assert [r.label_error for r in got] == [errors[labels == k].sum() for k in labels]


def test_bounds_spare_scans():
    """Bounds stay below true distances, and entries that have not moved need no second look."""
    draw = np.random.default_rng(1)
    x = np.floor(draw.normal(size=(500, 4)) * 1000)
    first = x[:64].copy()
    own, _, bound, stamp = vector_codes.nearest_entries(x, [first], np.zeros(500, int), np.zeros((500, 8)), np.zeros((500, 8), int))
    moved = first + draw.integers(-3, 4, first.shape)
    again, error, later, stamps = vector_codes.nearest_entries(x, [first, moved], own, bound, stamp)
    distance = ((x[:, None] - moved) ** 2).sum(axis=2)
    assert (again == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
    assert (stamps == 0).mean() > 0.5
    distance[np.arange(500), again] = np.inf
    for g in range(8):
        now = later[:, g] - np.where(stamps[:, g] == 0, np.sqrt(((moved - first) ** 2).sum(axis=1))[8 * g:8 * g + 8].max(), 0)
        assert (now <= np.sqrt(distance[:, 8 * g:8 * g + 8].min(axis=1))).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    codes, _ = vector_codes.compress(spark, none)
    assert vector_codes.with_label_error(codes).count() == 0
