"""Tests for the gradient and hessian histograms used to grow trees."""

import numpy as np
import pytest

from daycast.models.rounds import Nodes, Round
from daycast.models.settings import BoostSettings
from daycast.models.shards import Shard


@pytest.mark.parametrize("models", [1, 3])
@pytest.mark.parametrize(
    ("bins", "features", "sweeps"), [(32, 6, 3), (32, 5, 3), (2, 1, 1), (255, 5, 5)]
)
def test_histograms_are_exact_when_features_share_a_pass(
    models, bins, features, sweeps
):
    rng, num_rows = np.random.default_rng(0), 500
    shard = Shard(
        rng.integers(bins + 1, size=(features, num_rows), dtype=np.uint8),
        rng.integers(2**32, size=num_rows, dtype=np.uint32),
        rng.choice([0, 1, np.nan], (models, num_rows)),
        rng.normal(size=(models, num_rows)).astype(np.float32),
    )
    boosting_round = Round.draw(
        rng,
        features,
        np.full(models, 2.5),
        BoostSettings(bins=bins, feature_sample=1.0),
    )
    boosting_round.trees.last_left_bin[:, 0] = bins // 2
    residuals = boosting_round.residuals(shard)
    assert len(residuals.cells) == sweeps

    for level, in_node in enumerate(
        [np.ones(num_rows, bool), shard.bins[0] > bins // 2]
    ):
        actual = boosting_round.histograms(
            Nodes(level, np.arange(models), np.full(models, level)), [residuals]
        )
        in_bin = (shard.bins == np.arange(bins + 1)[:, None, None]) & in_node
        expected = np.einsum("bfr,mr->bmf", in_bin, residuals.derivatives)
        np.testing.assert_array_equal(
            actual, np.stack([expected.real, expected.imag], axis=-1)
        )
