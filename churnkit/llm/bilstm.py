"""A small bidirectional LSTM tagger in numpy, with or without CRF transitions.

Sequences of one batch are padded to the same length; ``mask`` (time, batch)
is 1 on real steps.  Arrays run time first.
"""

from __future__ import annotations

import numpy as np

from churnkit.llm.learning import Adam, sigmoid


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class BiLSTM:
    """Inputs are symbol ids (``one_hot``) or vectors; outputs are scores per label."""

    def __init__(self, n_in: int, n_hidden: int, n_labels: int, one_hot: bool, seed: int = 0):
        rng = np.random.default_rng(seed)
        h = n_hidden
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0] if not one_hot else h), shape).astype(np.float32)
        self.n_hidden, self.one_hot = h, one_hot
        self.params = []
        for _ in range(2):
            bias = np.zeros(4 * h, np.float32)
            bias[h:2 * h] = 1.0  # start by remembering
            self.params += [draw(n_in, 4 * h), rng.normal(0, 1 / np.sqrt(h), (h, 4 * h)).astype(np.float32), bias]
        self.params += [rng.normal(0, 1 / np.sqrt(2 * h), (2 * h, n_labels)).astype(np.float32),
                        np.zeros(n_labels, np.float32), np.zeros((n_labels, n_labels), np.float32)]

    @property
    def transitions(self) -> np.ndarray:
        return self.params[8]

    def _run(self, x, mask, direction, keep):
        w_in, w_state, bias = self.params[3 * direction:3 * direction + 3]
        drive = (w_in[x] if self.one_hot else x @ w_in) + bias
        steps, n, h = len(drive), drive.shape[1], self.n_hidden
        state, cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        out, trace = np.empty((steps, n, h), np.float32), []
        for t in (range(steps) if direction == 0 else reversed(range(steps))):
            z = drive[t] + state @ w_state
            gates = sigmoid(z[:, :3 * h])
            i, f, o, g = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:], np.tanh(z[:, 3 * h:])
            m = mask[t][:, None]
            before = (state, cell)
            cell = m * (f * cell + i * g)
            squashed = np.tanh(cell)
            state = m * o * squashed
            out[t] = state
            if keep:
                trace.append((t, i, f, o, g, squashed, m, *before))
        return out, trace

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Label scores (time, batch, label)."""
        both = np.concatenate([self._run(x, mask, d, False)[0] for d in (0, 1)], axis=2)
        return both @ self.params[6] + self.params[7]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, crf: bool) -> tuple[float, list]:
        """Mean loss per step and the gradients of all parameters."""
        runs = [self._run(x, mask, d, True) for d in (0, 1)]
        both = np.concatenate([r[0] for r in runs], axis=2)
        scores = both @ self.params[6] + self.params[7]
        loss, d_scores, d_trans = (crf_loss if crf else softmax_loss)(scores, mask, labels, self.transitions)
        grads = [np.zeros_like(p) for p in self.params]
        grads[6], grads[7] = np.einsum("tbh,tbk->hk", both, d_scores), d_scores.sum(axis=(0, 1))
        grads[8] = d_trans
        d_both, h = d_scores @ self.params[6].T, self.n_hidden
        for direction, (_, trace) in enumerate(runs):
            w_state = self.params[3 * direction + 1]
            d_state = d_cell = np.zeros((x.shape[1], h), np.float32)
            d_drive = np.zeros((len(x), x.shape[1], 4 * h), np.float32)
            for t, i, f, o, g, squashed, m, state, cell in reversed(trace):
                d_out = (d_both[t, :, direction * h:(direction + 1) * h] + d_state) * m
                d_inner = d_cell * m + d_out * o * (1 - squashed**2)
                d_z = np.concatenate([d_inner * g * i * (1 - i), d_inner * cell * f * (1 - f),
                                      d_out * squashed * o * (1 - o), d_inner * i * (1 - g**2)], axis=1)
                d_drive[t] = d_z
                grads[3 * direction + 1] += state.T @ d_z
                d_state, d_cell = d_z @ w_state.T, d_inner * f
            flat = d_drive.reshape(-1, 4 * h)
            if self.one_hot:
                grads[3 * direction] = np.eye(len(self.params[3 * direction]), dtype=np.float32)[x.ravel()].T @ flat
            else:
                grads[3 * direction] = x.reshape(-1, x.shape[2]).T @ flat
            grads[3 * direction + 2] = flat.sum(axis=0)
        return loss, grads

    def fit(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, crf: bool, epochs: int,
            batch: int = 64, rate: float = 0.01, seed: int = 0, by_length: bool = False) -> float:
        """Train on sequences (time, batch); returns the last epoch's mean loss.

        ``by_length`` puts sequences of like length into one batch, so that short ones take less time.
        """
        rng, adam, loss = np.random.default_rng(seed), Adam(self.params, rate), 0.0
        for epoch in range(epochs):
            adam.rate = rate * (1 - epoch / epochs)
            order, losses = rng.permutation(x.shape[1]), []
            if by_length:
                order = order[np.argsort(mask[:, order].sum(axis=0), kind="stable")]
            starts = np.arange(0, len(order), batch)
            for i in rng.permutation(starts) if by_length else starts:
                own = order[i:i + batch]
                steps = max(1, int(mask[:, own].sum(axis=0).max()))
                loss, grads = self.gradients(x[:steps, own], mask[:steps, own], labels[:steps, own], crf)
                norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
                adam.step([g * min(1.0, 1.0 / max(norm, 1e-9)) for g in grads])
                losses.append(loss)
            loss = float(np.mean(losses))
        return loss


def softmax_loss(scores, mask, labels, transitions):
    """Cross-entropy of each step's label on its own."""
    p = np.exp(scores - _logsumexp(scores, 2)[..., None])
    t, b = np.indices(labels.shape)
    loss = -(np.log(np.maximum(p[t, b, labels], 1e-12)) * mask).sum() / mask.sum()
    p[t, b, labels] -= 1
    return float(loss), p * mask[..., None] / mask.sum(), np.zeros_like(transitions)


def crf_loss(scores, mask, labels, transitions):
    """Negative log-likelihood of whole label sequences; the first step of each is real."""
    steps, n, k = scores.shape
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[0] = scores[0]
    for t in range(1, steps):
        moved = _logsumexp(forward[t - 1][:, :, None] + transitions, 1) + scores[t]
        forward[t] = np.where(mask[t][:, None] > 0, moved, forward[t - 1])
    for t in range(steps - 2, -1, -1):
        moved = _logsumexp(transitions[None] + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        backward[t] = np.where(mask[t + 1][:, None] > 0, moved, backward[t + 1])
    total = _logsumexp(forward[-1], 1)
    t, b = np.indices(labels.shape)
    path = (scores[t, b, labels] * mask).sum() + (transitions[labels[:-1], labels[1:]] * mask[1:]).sum()
    d_scores = np.exp(forward + backward - total[None, :, None]) * mask[..., None]
    d_scores[t, b, labels] -= mask
    pair = np.exp(forward[:-1, :, :, None] + transitions + (scores[1:] + backward[1:])[:, :, None, :]
                  - total[None, :, None, None]) * mask[1:, :, None, None]
    d_trans = pair.sum(axis=(0, 1))
    np.add.at(d_trans, (labels[:-1], labels[1:]), -mask[1:])
    size = mask.sum()
    return float((total.sum() - path) / size), (d_scores / size).astype(np.float32), (d_trans / size).astype(np.float32)


def viterbi(scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best label sequence of every column (time, batch)."""
    steps, n, k = scores.shape
    best, back = scores[0], np.zeros((steps, n, k), np.int32)
    for t in range(1, steps):
        reach = best[:, :, None] + transitions
        moved = reach.max(axis=1) + scores[t]
        real = mask[t][:, None] > 0
        back[t] = np.where(real, reach.argmax(axis=1), np.arange(k))
        best = np.where(real, moved, best)
    labels = np.zeros((steps, n), np.int32)
    labels[-1] = best.argmax(axis=1)
    for t in range(steps - 1, 0, -1):
        labels[t - 1] = back[t, np.arange(n), labels[t]]
    return labels
