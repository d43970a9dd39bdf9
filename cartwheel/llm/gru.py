"""A gated recurrent network over token numbers, with a class-factored softmax, in numpy."""

from __future__ import annotations

import numpy as np

#: Units of the state, classes of tokens, and tokens of a class.
UNITS, CLASSES, WIDTH = 16, 64, 64

#: Steps that errors are traced back, texts trained side by side, and tokens of a piece that a longer text is trained in.
WINDOW, BATCH, PIECE = 16, 512, 256

Weights = dict[str, np.ndarray]


def fresh(used: int) -> Weights:
    """Weights before training; tokens from number `used` on never occur."""
    rng = np.random.default_rng(0)
    bias = np.zeros((CLASSES, WIDTH), np.float32)
    bias.ravel()[used:] = -30
    return {"token": rng.normal(0, 0.1, (CLASSES * WIDTH, 3 * UNITS)).astype(np.float32),
            "state": rng.normal(0, 0.2, (UNITS, 3 * UNITS)).astype(np.float32),
            "class": np.zeros((UNITS, CLASSES), np.float32), "class_bias": np.zeros(CLASSES, np.float32),
            "word": np.zeros((CLASSES, UNITS, WIDTH), np.float32), "word_bias": bias}


def _step(w: Weights, token: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    given, kept = w["token"][token], state @ w["state"]
    gates = 1 / (1 + np.exp(-(given[:, : 2 * UNITS] + kept[:, : 2 * UNITS])))
    update, reset = gates[:, :UNITS], gates[:, UNITS:]
    new = np.tanh(given[:, 2 * UNITS :] + reset * kept[:, 2 * UNITS :])
    return new + update * (state - new), (token, state, update, reset, new, kept[:, 2 * UNITS :])


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def _predict(w: Weights, states: np.ndarray, targets: np.ndarray, slopes: Weights | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each target after its state, and the slope of their sum by the states if `slopes` is to be filled."""
    kind, place = targets // WIDTH, targets % WIDTH
    rows = np.arange(len(targets))
    by_class = _log_softmax(states @ w["class"] + w["class_bias"])
    result, back = by_class[rows, kind], np.zeros_like(states)
    if slopes is not None:
        error = -np.exp(by_class)
        error[rows, kind] += 1
        slopes["class"], slopes["class_bias"] = states.T @ error, error.sum(0)
        back = error @ w["class"].T
        slopes["word"], slopes["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
    order = np.argsort(kind, kind="stable")
    used, first = np.unique(kind[order], return_index=True)
    for c, own in zip(used, np.split(order, first[1:])):
        here = states[own]
        words = _log_softmax(here @ w["word"][c] + w["word_bias"][c])
        result[own] += words[np.arange(len(own)), place[own]]
        if slopes is not None:
            error = -np.exp(words)
            error[np.arange(len(own)), place[own]] += 1
            slopes["word"][c], slopes["word_bias"][c] = here.T @ error, error.sum(0)
            back[own] += error @ w["word"][c].T
    return result, back


def log_likelihoods(w: Weights, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log-probability of each whole text; token 0 ends a text, and stands before its first token.

    All texts advance side by side, and each keeps its state from window to window.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    first, totals = bounds[:-1][order], np.zeros(len(order))
    active = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
    state = np.zeros((len(order), UNITS), np.float32)
    before = np.zeros(len(order), np.int64)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    for t, n in enumerate(active):
        state, _ = _step(w, before[:n], state[:n])
        before = tokens[first[:n] + t]
        held.append((state, before))
        waiting += n
        if waiting >= BATCH * WINDOW or t == len(active) - 1:
            scores, _ = _predict(w, np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]))
            owner = np.concatenate([np.arange(len(x)) for x, _ in held])
            totals += np.bincount(owner, scores, len(totals))
            held, waiting = [], 0
    result = np.zeros(len(order))
    result[order] = totals
    return result


class Trainer:
    """Adam on the log-likelihood, with errors traced back through one window and states carried on to the next."""

    def __init__(self, weights: Weights, rate: float):
        self.weights, self.rate, self.steps = {k: x.copy() for k, x in weights.items()}, rate, 0
        self.moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in weights.items()}

    def learn(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        """One pass over all texts."""
        cuts = np.concatenate([np.arange(a, b, PIECE) for a, b in zip(bounds[:-1], bounds[1:])] or [bounds[:0]])
        ends = np.append(cuts[1:], bounds[-1])
        sizes = ends - cuts
        order = np.argsort(-sizes, kind="stable")
        groups = np.split(order, np.arange(BATCH, len(order), BATCH)) if len(order) else []
        for i in np.random.default_rng(1).permutation(len(groups)):
            first, size = cuts[groups[i]], sizes[groups[i]]
            state, before = np.zeros((len(first), UNITS), np.float32), np.zeros(len(first), np.int64)
            for start in range(0, size[0], WINDOW):
                traces, states, targets = [], [], []
                for t in range(start, min(start + WINDOW, size[0])):
                    n = int(np.searchsorted(-size, -(t + 1), "right"))
                    state, trace = _step(self.weights, before[:n], state[:n])
                    before = tokens[first[:n] + t]
                    traces.append(trace)
                    states.append(state)
                    targets.append(before)
                self._update(traces, states, targets)

    def _update(self, traces: list, states: list, targets: list) -> None:
        w, slopes = self.weights, {}
        count = sum(map(len, states))
        _, back = _predict(w, np.concatenate(states), np.concatenate(targets), slopes)
        backs = np.split(back, np.cumsum([len(x) for x in states])[:-1])
        slopes["token"], slopes["state"] = np.zeros_like(w["token"]), np.zeros_like(w["state"])
        ahead = np.zeros((0, UNITS), np.float32)
        used, given = [], []
        for (token, state, update, reset, new, kept), now in zip(reversed(traces), reversed(backs)):
            now[: len(ahead)] += ahead
            by_new = now * (1 - update) * (1 - new**2)
            by_update = now * (state - new) * update * (1 - update)
            by_reset = by_new * kept * reset * (1 - reset)
            inner = np.concatenate((by_update, by_reset, by_new * reset), 1)
            slopes["state"] += state.T @ inner
            ahead = now * update + inner @ w["state"].T
            used.append(token)
            given.append(np.concatenate((by_update, by_reset, by_new), 1))
        used, given = np.concatenate(used), np.concatenate(given)
        order = np.argsort(used, kind="stable")
        tokens, first = np.unique(used[order], return_index=True)
        slopes["token"][tokens] = np.add.reduceat(given[order], first, 0)
        self.steps += 1
        norm = np.sqrt(sum(float((x**2).sum()) for x in slopes.values())) / count
        for name, slope in slopes.items():
            slope *= 1 / (count * max(1.0, norm))
            m, v = self.moments[name]
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            w[name] += self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-6)
