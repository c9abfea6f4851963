import numpy as np
import pytest

from cohortlab.operators.neighbours import nearest_rows


@pytest.mark.parametrize("step", [0.001, 1])
def test_nearest_rows_equal_those_of_all_pairs(step):
    random = np.random.default_rng(3)
    asked, dealt = (np.round(random.normal(size=(n, 5)) / step) * step for n in (300, 6000))
    for side in (asked, dealt):
        side[random.random(side.shape) < 0.3] = np.nan
    gaps = asked[:, None] - dealt[None]
    shared = (~np.isnan(gaps)).sum(axis=2)
    distance = np.round(np.sqrt(np.nansum(gaps ** 2, axis=2) / np.maximum(shared, 1)), 9)
    distance[shared < 3] = np.inf
    best = np.argsort(distance, axis=1, kind="stable")[:, :4]
    usable = np.isfinite(np.take_along_axis(distance, best, 1))
    i, j, found = nearest_rows(asked, dealt, k=4, least=3)
    assert i.tolist() == np.repeat(np.arange(300), usable.sum(axis=1)).tolist()
    assert j.tolist() == best[usable].tolist()
    assert np.allclose(found, np.take_along_axis(distance, best, 1)[usable], atol=1e-9)
