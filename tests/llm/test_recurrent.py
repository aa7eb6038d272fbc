"""Gradients of the recurrent layer against differences."""

import numpy as np
import pytest

from taxilake.llm.recurrent import carried_gradients, carry_state, layer_gradients, new_layer, run_layer


@pytest.mark.parametrize("name", ["inputs", "steps"])
def test_layer_gradients_match_differences(name):
    rng = np.random.default_rng(5)
    layer = new_layer(6, 4, rng)
    symbols, first = rng.integers(0, 6, (7, 3)), rng.normal(0, 0.5, (3, 4)).astype(np.float32)
    towards = rng.normal(0, 1, (7, 3, 4)).astype(np.float32)
    states, kept = run_layer(layer, symbols, first)
    grads = layer_gradients(layer, symbols, states, kept, towards)[name]

    def loss(place, change):
        moved = {**layer, name: layer[name].copy()}
        moved[name][place] += change
        return float((run_layer(moved, symbols, first)[0][1:].astype(float) * towards).sum())

    for place in np.ndindex(grads.shape):
        assert grads[place] == pytest.approx((loss(place, 0.01) - loss(place, -0.01)) / 0.02, rel=1e-2, abs=2e-3)


def test_rows_along_the_last_axis_have_the_same_states_and_gradients():
    rng = np.random.default_rng(7)
    layer = new_layer(9, 4, rng)
    symbols, first = rng.integers(0, 8, (11, 5)), rng.normal(0, 0.5, (5, 4)).astype(np.float32)  # the last symbol is never read
    towards = rng.normal(0, 1, (11, 5, 4)).astype(np.float32)
    states, kept = run_layer(layer, symbols, first)
    carried, carried_kept = carry_state(layer, symbols, first.T, learn=True)
    assert np.allclose(carried.swapaxes(1, 2), states, atol=1e-6)
    expected = layer_gradients(layer, symbols, states, kept, towards)
    found = carried_gradients(layer, symbols, carried, carried_kept, towards.swapaxes(1, 2))
    assert found.keys() == expected.keys()
    assert all(np.allclose(found[name], expected[name], rtol=1e-4, atol=1e-5) for name in expected)
