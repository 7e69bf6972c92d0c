import itertools

import numpy as np
import pytest

from churnkit.llm.bilstm import BiLSTM, crf_loss, viterbi


def _batch(one_hot):
    rng = np.random.default_rng(1)
    mask = (np.arange(5)[:, None] < np.array([5, 3, 1])).astype(np.float32)
    x = rng.integers(0, 4, (5, 3)) if one_hot else rng.normal(size=(5, 3, 4)).astype(np.float32)
    return x, mask, rng.integers(0, 3, (5, 3)) * mask.astype(int)


@pytest.mark.parametrize("one_hot,crf", list(itertools.product([True, False], repeat=2)))
def test_gradients_match_finite_differences(one_hot, crf):
    x, mask, labels = _batch(one_hot)
    net = BiLSTM(4, 3, 3, one_hot)
    net.params = [p.astype(np.float64) + 0.05 for p in net.params]
    _, grads = net.gradients(x, mask, labels, crf)
    for p, g in zip(net.params, grads):
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        kept, eps = p[place], 1e-2
        p[place] = kept + eps
        up, _ = net.gradients(x, mask, labels, crf)
        p[place] = kept - eps
        down, _ = net.gradients(x, mask, labels, crf)
        p[place] = kept
        assert (up - down) / (2 * eps) == pytest.approx(g[place], rel=2e-2, abs=1e-4)


def test_crf_matches_enumeration():
    rng = np.random.default_rng(2)
    scores, transitions = rng.normal(size=(4, 1, 3)), rng.normal(size=(3, 3))
    labels, mask = np.array([[0], [2], [1], [1]]), np.ones((4, 1))
    value = lambda path: sum(scores[t, 0, k] for t, k in enumerate(path)) + sum(
        transitions[a, b] for a, b in itertools.pairwise(path))
    paths = list(itertools.product(range(3), repeat=4))
    loss, _, _ = crf_loss(scores, mask, labels, transitions)
    total = np.log(sum(np.exp(value(p)) for p in paths))
    assert loss * 4 == pytest.approx(total - value((0, 2, 1, 1)))
    assert tuple(viterbi(scores, mask, transitions)[:, 0]) == max(paths, key=value)
