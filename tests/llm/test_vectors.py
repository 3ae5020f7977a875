from __future__ import annotations

import numpy as np
import pytest

from shoplane.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node long, n string"


@pytest.mark.parametrize("pivots,block", [(16, 2048), (5, 40)])
def test_links_equal_those_of_all_pairs(spark, pivots, block):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(30, 12))
    made = [centres[rng.integers(30)] + rng.normal(size=12) * rng.choice([0, 0.05, 0.12, 0.3]) for _ in range(400)]
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(3)), None, None) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 12, [None, *[1.0] * 11], [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows += [(1000 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(2000, rows[0][1], None, None, None), (2001, [1.0, 2.0], 1, None, None)]
    found = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), pivots=pivots, block=block).collect()}
    assert len(found) == len(rows)
    data, labels = np.array([r[1] for r in rows[:400]]), np.array([r[2] for r in rows[:400]])
    norms = np.linalg.norm(data, axis=1)
    near = (data @ data.T / np.outer(norms, norms) >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    reach = near | np.eye(400, dtype=bool)
    for _ in range(9):
        reach = (reach.astype(int) @ reach) > 0
    for i in range(400):
        assert (found[i].n_links, found[i].component_id) == (near[i].sum(), reach[i].argmax())
        assert found[i].kept == (found[i].component_id == i)
    assert all((found[1000 + i].n_links, found[1000 + i].component_id) == (0, 1000 + i) for i in range(6))
    assert (found[2000].n_links, found[1006].n_links, found[2001].component_id) == (0, 1, 1006)
    assert vectors.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_guests_of_a_cell_are_compared_with_its_residents_only(monkeypatch):
    seen, compare = [], vectors.linked_pairs
    monkeypatch.setattr(vectors, "linked_pairs", lambda left, right, least: seen.append((len(left), len(right))) or compare(left, right, least))
    points = np.array([[1.0, 0.0], [1.0, 0.01], [1.0, 0.02], [0.0, 1.0], [1.0, 0.03]])
    guest, copies = np.array([False, True, True, True, False]), np.array([1, 2, 3, 4, 5])
    first, second, counts = vectors.cell_links(points, guest, copies, 0.98)
    assert seen == [(2, 5)]
    assert counts.tolist() == [10, 6, 6, 0, 6]
    assert {*first, *second} == {0, 1, 2, 4} and len(first) == 3
    first, second, counts = vectors.cell_links(points, guest, copies, 0.98, np.array([0, 0, 1, 1, 0]))
    assert (counts.tolist(), len(first)) == ([3, 0, 6, 0, 3], 2)
    assert [len(x) for x in vectors.cell_links(points, guest | True, copies, 0.98)] == [0, 0, 5]
