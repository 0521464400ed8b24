"""The pivot index against brute force on more vectors than one list holds."""

import numpy as np
import pytest

from hangar.llm import vectors


@pytest.mark.parametrize("width, cosine", [(16, 0.92), (96, 0.91)])
def test_links_near_the_threshold_are_found_once(spark, width, cosine):
    rng = np.random.default_rng(width)
    base = rng.normal(size=(2000, width))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    table = np.concatenate([base, cosine * base + (1 - cosine ** 2) ** 0.5 * aside, base[:30] * 3])
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = vectors.similar_vectors(spark.createDataFrame(list(enumerate(table.tolist())), "vec_id long, embedding array<double>"))
    found = np.array([r.n_links for r in rows.orderBy("vec_id").collect()])
    assert (found <= links).all()
    assert found.sum() >= 0.95 * links.sum(), (found.sum(), links.sum())


def test_every_two_vectors_have_one_first_list():
    rng = np.random.default_rng(3)
    a, b = (np.stack([rng.permutation(14)[:vectors.NEAREST] for _ in range(500)]) for _ in range(2))

    def lists(order):
        return {tuple(sorted((int(order[i]), int(order[j])))) for i in range(vectors.LEADING) for j in range(i + 1, len(order))}

    for x, y, first in zip(a, b, vectors._first_list(a, b)):
        common = lists(x) & lists(y)
        want = min((p * vectors.MOST_PIVOTS + q for p, q in common), default=vectors.MOST_PIVOTS ** 2)
        assert first == want
