"""Vector codes against plain rounds that compare every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from fundlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, id string"


def plain_codes(vectors, entries, rounds, parts=4):
    """The codes, errors and codebooks of whole vectors in the order of their ids."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].copy()
    for step in range(rounds + 1):
        apart = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=1)
        if step < rounds:
            for p in range(parts):
                for e in range(len(books)):
                    own = x[codes[:, p] == e, p]
                    if len(own):
                        books[e, p] = own.sum(axis=0) // len(own)
    return codes, apart.min(axis=1).sum(axis=1), books.swapaxes(0, 1)


@pytest.mark.parametrize("scale", [0.02, 1.0, 30_000.0])
def test_codes_equal_full_comparison(spark, scale):
    """Small scales give many ties, large ones distances beyond the exact range of floats."""
    rng = np.random.default_rng(5)
    vectors = (rng.uniform(-1, 1, (300, 8)) * scale).astype(np.float32).tolist()
    vectors += vectors[:40]
    rows = [(i, v, i % 3 or None, "c", "i") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, "c", "i"), (-2, [None] + [0.5] * 7, 1, "c", "i"), (-3, [float("nan")] * 8, 1, "c", "i"),
           (-4, [float("inf")] * 8, None, "c", "i"), (900, [0.5] * 4, 1, "c", "i"), (901, [], 1, "c", "i")]
    found, books = vector_codes.compress(spark.createDataFrame(odd + rows, SCHEMA).repartition(6), entries=32, rounds=3)
    codes, errors, want = plain_codes(vectors, 32, 3)
    assert (books == want).all()
    got = sorted((r["id"], r["label"], r["codes"], r["error"]) for r in found.collect())
    assert [(a, c, d) for a, _, c, d in got] == [(i, codes[i].tolist(), errors[i]) for i in range(len(vectors))]
    assert [b for _, b, _, _ in got] == [i % 3 or None for i in range(len(vectors))]
    assert np.abs(vector_codes.decode(got[7][2], books) - vectors[7]).max() <= np.sqrt(got[7][3] + 1) / 1024 + 1 / 1024


def test_no_vectors_give_no_codes(spark):
    found, books = vector_codes.compress(spark.createDataFrame([(1, None, 1, "c", "i")], SCHEMA))
    assert found.collect() == [] and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1, "c", "i")], SCHEMA))
