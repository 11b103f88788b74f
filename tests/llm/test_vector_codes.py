"""Vector codes against a plain search of every entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from edpulse.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<double>, label int, code string"


def plain(rows, parts, entries, rounds, scale):
    """The same codes by comparing each part with every entry, in Python's own integers."""
    kept = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    starts = sorted((i, v) for (i, _, _), v in zip(kept, cut) if i is not None)[:entries]
    books = [[v[p] for _, v in starts] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)] for v in cut]

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for v, f in zip(cut, found) if f[p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    errors = [sum(d for d, _ in f) for f in found]
    label_errors = {}
    for (_, _, label), e in zip(kept, errors):
        label_errors[label] = label_errors.get(label, 0) + e
    fits = lambda x: x if x < 2 ** 63 else None
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((-1 if i is None else i, "".join(f"{k:02x}" for _, k in f), fits(e), fits(label_errors[label]), digest)
                  for (i, _, label), f, e in zip(kept, found, errors))


@pytest.mark.parametrize("size", [1.0, 1e6, 1e200])
def test_codes_equal_plain_search(spark, size):
    r = random.Random(7)
    rows = [(i, [size * round(r.gauss(0, 1), 1 if i % 3 else 6) for _ in range(8)], r.choice([None, 1, 2])) for i in range(150)]
    rows += [(5, rows[5][1], 1), (None, rows[7][1], None)]  # a repeated id and a missing one
    odd = [(900, None, 1), (901, [], 1), (902, [None] * 8, 1), (903, [float("nan")] * 8, 1), (904, [float("inf")] * 8, 1),
           (905, [1.0] * 12, 1), (906, [1.0] * 7, 1)]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd], SCHEMA).repartition(5)
    got = vector_codes.compress(table, parts=2, entries=12, rounds=3)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted((-1 if r.vec_id is None else r.vec_id, *r[1:]) for r in got.collect()) == plain(rows, 2, 12, 3, 1024)


def test_tables_without_usable_vectors(spark):
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).count() == 0


def test_search_skips_far_entries():
    r = np.random.default_rng(3)
    book = (np.arange(8)[:, None] * 10_000 + r.integers(0, 50, (8, 32, 4)).reshape(8, 32 * 4)).reshape(-1, 4)
    rows = book[r.integers(0, len(book), 2000)] + r.integers(-20, 20, (2000, 4))
    best, distance, measured = vector_codes.nearest_entries(rows, book, vector_codes.neighbour_lists(book))
    apart = ((rows[:, None] - book) ** 2).sum(2)
    assert np.array_equal(best, apart.argmin(1)) and np.array_equal(distance, apart.min(1))
    assert measured < 0.5 * len(rows) * len(book)
