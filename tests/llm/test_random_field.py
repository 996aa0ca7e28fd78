"""Test belief propagation against brute-force enumeration of all label assignments."""

from itertools import product

import numpy as np
import pytest

from corpusmill.llm.random_field import Forest, fit_weights


@pytest.mark.parametrize(
    "forest",
    [
        Forest.of_chains(np.array([0, 1, 2, 3, 0, 0, 1])),
        Forest(np.array([-1, 0, 0, 1, 1, -1, 4]), np.array([0, 1, 1, 2, 2, 0, 3])),
    ],
)
def test_marginals_and_partition_function_match_brute_force(forest):
    potentials = np.random.default_rng(0).normal(0, 2, (7, 3))
    potential_table = np.column_stack([np.zeros(7), potentials])
    assignments = np.array([*product([0, 1], repeat=7)])
    weights = np.exp(
        [
            potential_table[np.arange(7), 2 * np.append(y, 0)[forest.parents] + y].sum()
            for y in assignments
        ]
    )
    assert forest.infer(potentials)[1] == pytest.approx(np.log(weights.sum()))
    assert forest.marginals(potentials) == pytest.approx(
        weights @ assignments / weights.sum()
    )


def test_fitting_recovers_markov_chain_transitions():
    rng = np.random.default_rng(1)
    labels = (
        np.cumsum(rng.random((400, 50)) < [0.5] + [0.1] * 49, axis=1).ravel() % 2 == 1
    )
    positions = np.tile(np.arange(50), 400)
    features = np.column_stack([positions > 0, positions == 0]).astype(float)
    weight_01, weight_10, weight_11 = fit_weights(
        Forest.of_chains(positions), features, labels, 0.01
    )[0]
    assert weight_11 - weight_01 - weight_10 == pytest.approx(2 * np.log(9), abs=0.15)
