"""A small gated recurrent language model in numpy.

The next token's probability is that of its class times that of the token in
its class. Output weights start at zero and biases at the log frequencies, so an
untrained model equals the word frequencies and training starts from there.
"""

from __future__ import annotations

from heapq import heapreplace

import numpy as np

ROWS_AT_ONCE = 8192  # whose class scores fit a processor's cache


def class_size(n: int) -> int:
    """Tokens per class, so that choosing a class and a token in it takes about the same work."""
    return max(32, round((n - 1) ** 0.5))


def new_weights(counts: np.ndarray, hidden: int = 16, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights for tokens with these counts; the last token has a class of its own."""
    random, n = np.random.default_rng(seed), len(counts)
    size = class_size(n)
    classes = -(-(n - 1) // size) + 1
    within = np.full(classes * size, -1e9)
    places = place_of(np.arange(n), n)
    within[places] = np.log(counts + 1.0)
    within = within.reshape(classes, size)
    of_class = np.log(np.exp(within).sum(axis=1))
    weights = {
        "input": random.normal(0, 0.3, (n, 3 * hidden)), "state": random.normal(0, hidden ** -0.5, (hidden, 3 * hidden)),
        "class": np.zeros((hidden, classes)), "class_bias": of_class - of_class.max(),
        "token": np.zeros((classes, size, hidden)), "token_bias": within - of_class[:, None]}
    return {name: value.astype(np.float32) for name, value in weights.items()}


def place_of(token: np.ndarray, n: int) -> np.ndarray:
    """Class times class size plus place in the class."""
    size = class_size(n)
    return np.where(token == n - 1, -(-(n - 1) // size) * size, token)


def _choice(x: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The log probability of each column's picked row; the odds of all rows and their sums.

    ``x`` holds the scores, choices x tokens, and is changed.
    """
    x -= x.max(axis=0)
    chosen, odds = x[picked, np.arange(x.shape[1])], np.exp(x, out=x)
    total = np.ones(len(x), x.dtype) @ odds
    return chosen - np.log(total), odds, total


def _choice_error(odds: np.ndarray, total: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The gradient of the negative log probability by the scores; changes ``odds``."""
    odds /= total
    odds[picked, np.arange(odds.shape[1])] -= 1
    return odds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Changes ``x``. Its ends are far enough out for every float type to round to 0 or 1."""
    np.exp(np.negative(np.maximum(x, -80, out=x), out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _order(x: np.ndarray, n: int) -> np.ndarray:
    """Stable order of numbers below ``n``; numpy sorts small types fastest."""
    return np.argsort(x.astype(np.min_scalar_type(n)), axis=None, kind="stable")


def _rows(x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows (last axis) of ``x`` where ``real`` is true, and their places."""
    places = np.flatnonzero(real)
    return x.reshape(-1, x.shape[-1]).take(places, axis=0), places


def _by_gate(x: np.ndarray, hidden: int) -> np.ndarray:
    """Weights of the three gates, which lie side by side in each row, as one block each."""
    return np.ascontiguousarray(x.reshape(len(x), 3, hidden).swapaxes(0, 1))


def run_window(weights, before: np.ndarray, start: np.ndarray, state: np.ndarray):
    """States after each step of ``before`` (time x lane), and what the gradient needs.

    ``start`` marks the first token of a text, where the state is empty.
    """
    hidden, kept, states = state.shape[1], [], np.empty((*before.shape, state.shape[1]), state.dtype)
    by_input, by_state = _by_gate(weights["input"], hidden), _by_gate(weights["state"], hidden)
    for t in range(len(before)):
        old = state.copy()
        old[start[t]] = 0
        given, fed = by_input.take(before[t], axis=1), old @ by_state
        given[:2] += fed[:2]
        keep, reset = _sigmoid(given[:2])
        new = reset * fed[2]
        new += given[2]
        np.tanh(new, out=new)
        state = states[t]
        np.subtract(old, new, out=state)
        state *= keep
        state += new
        kept.append((old, keep, reset, new, fed[2]))
    return states, kept


def token_scores(weights, states: np.ndarray, token: np.ndarray, gradient: dict | None = None):
    """Natural log probability of each token given its state; adds to ``gradient`` if given.

    Returns the scores, and the gradient of their negative sum by the states.
    """
    n = len(weights["input"])
    of_class, place = np.divmod(place_of(token, n), class_size(n))
    # Tokens of a class stand together, so that each step works on a slice.
    order = _order(of_class, n)
    states, of_class, place = states.take(order, axis=0), of_class[order], place[order]
    kind = np.result_type(states, weights["class"])
    scores, back = np.empty(len(token), kind), None if gradient is None else np.empty(states.shape, kind)
    for at in range(0, len(token), ROWS_AT_ONCE):
        own = slice(at, at + ROWS_AT_ONCE)
        given, picked = states[own], of_class[own]
        x = weights["class"].T @ given.T
        x += weights["class_bias"][:, None]
        scores[own], *choice = _choice(x, picked)
        if gradient is not None:
            error = _choice_error(*choice, picked)
            gradient["class"] += (error @ given).T
            gradient["class_bias"] += error @ np.ones(len(given), kind)
            back[own] = error.T @ weights["class"].T
    cuts = np.searchsorted(of_class, np.arange(len(weights["token"])))  # the last class has one token
    for c in np.flatnonzero(np.diff(cuts)):
        for at in range(cuts[c], cuts[c + 1], ROWS_AT_ONCE):
            own = slice(at, min(at + ROWS_AT_ONCE, cuts[c + 1]))
            given, picked = states[own], place[own]
            x = weights["token"][c] @ given.T
            x += weights["token_bias"][c][:, None]
            found, *choice = _choice(x, picked)
            scores[own] += found
            if gradient is not None:
                error = _choice_error(*choice, picked)
                gradient["token"][c] += error @ given
                gradient["token_bias"][c] += error @ np.ones(len(given), kind)
                back[own] += error.T @ weights["token"][c]
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return scores[places], None if back is None else back.take(places, axis=0)


def window_gradient(weights, before, start, token, real, state, count: int = 1):
    """Gradient of a window's loss divided by ``count``, the summed scores and the last state.

    The gradient stops at the window's first step; ``real`` is false for padding.
    """
    gradient = {name: np.zeros_like(value) for name, value in weights.items()}
    states, kept = run_window(weights, before, start, state)
    given, places = _rows(states, real)
    scores, flat = token_scores(weights, given, token[real], gradient)
    if len(flat) < real.size:
        flat, found = np.zeros((real.size, flat.shape[1]), flat.dtype), flat
        flat[places] = found
    errors, hidden = flat.reshape(states.shape), state.shape[1]
    back = np.ascontiguousarray(_by_gate(weights["state"], hidden).swapaxes(1, 2))
    by_state, later = np.zeros((3, hidden, hidden), states.dtype), np.zeros_like(state)
    by_fed = np.empty((3, *state.shape), states.dtype)
    by_input = np.empty((*before.shape, 3 * hidden), states.dtype)
    for t in range(len(before) - 1, -1, -1):
        old, keep, reset, new, fed = kept[t]
        error = errors[t]
        error += later
        kept_error = error * keep
        by_new = (error - kept_error) * (1 - new * new)
        by_fed[0] = kept_error * (old - new) * (1 - keep)
        np.multiply(by_new, reset, out=by_fed[2])
        by_fed[1] = by_fed[2] * fed * (1 - reset)
        by_input[t, :, :hidden], by_input[t, :, hidden:2 * hidden], by_input[t, :, 2 * hidden:] = *by_fed[:2], by_new
        by_state += old.T @ by_fed
        later = kept_error + (by_fed @ back).sum(axis=0)
        later[start[t]] = 0
    gradient["state"] += by_state.swapaxes(0, 1).reshape(hidden, 3 * hidden)
    order = _order(before, len(weights["input"]))
    used, first = np.unique(before.ravel()[order], return_index=True)
    gradient["input"][used] = np.add.reduceat(by_input.reshape(-1, 3 * hidden).take(order, axis=0), first)
    return {name: value / count for name, value in gradient.items()}, float(scores.sum()), states[-1]


class Adam:
    """Adaptive gradient steps on a set of weights, in place."""

    def __init__(self, weights, rate: float = 0.01):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self.square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradient) -> None:
        self.steps += 1
        scale = self.rate * (1 - 0.99 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps)
        for name, value in gradient.items():
            self.mean[name] += 0.1 * (value - self.mean[name])
            self.square[name] += 0.01 * (value ** 2 - self.square[name])
            self.weights[name] -= scale * self.mean[name] / (np.sqrt(self.square[name]) + 1e-6)


def lanes(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts one after another in parallel lanes: tokens and text numbers, time x lane.

    There are as many lanes as the longest text allows to fill, up to ``most``.
    The longest text goes first, each to the shortest lane so far; -1 is padding,
    and fuller lanes come first.
    """
    sizes = [len(text) for text in texts]
    count = max(1, min(most, len(texts), round(1.5 * sum(sizes) / max(sizes))))
    open_lanes, members = [(0, lane) for lane in range(count)], [[] for _ in range(count)]
    for i in sorted(range(len(texts)), key=lambda i: -sizes[i]):
        filled, lane = open_lanes[0]
        members[lane].append(i)
        heapreplace(open_lanes, (filled + sizes[i], lane))
    token = np.full((max(open_lanes)[0], count), -1, np.int32)
    number = np.full_like(token, -1)
    for place, (filled, lane) in enumerate(sorted(open_lanes, reverse=True)):
        own = members[lane]
        token[:filled, place] = np.concatenate([texts[i] for i in own])
        number[:filled, place] = np.repeat(own, [sizes[i] for i in own])
    return token, number


def windows(token: np.ndarray, number: np.ndarray, length: int):
    """Consecutive windows over the lanes that are not over yet.

    Each has the tokens before, the starts of texts, the tokens, whether they
    are real, and the text numbers.
    """
    before = np.vstack([np.zeros_like(token[:1]), token[:-1]])
    start = np.vstack([np.ones_like(token[:1], bool), number[1:] != number[:-1]])
    before = np.where(start | (before < 0), 0, before)  # token 0 is the end of a text
    for t in range(0, len(token), length):
        part = slice(t, t + length), slice(0, int((number[t] >= 0).sum()))
        yield before[part], start[part], token[part], number[part] >= 0, number[part]


def train(weights, texts: list[np.ndarray], optimizer: Adam, lane_count: int = 512, length: int = 32) -> int:
    """One pass over whole texts; returns the number of tokens.

    Texts longer than an even share of the lanes are cut there, so that no text
    is learned from alone at the end.
    """
    longest = max(8 * length, sum(map(len, texts)) // lane_count)
    parts = [text[i:i + longest] for text in texts for i in range(0, len(text), longest)]
    token, number = lanes(parts, lane_count)
    state = np.zeros((token.shape[1], len(weights["state"])), np.float32)
    for before, start, target, real, _ in windows(token, number, length):
        # Every token weighs the same, also where only a few lanes are left.
        gradient, _, state = window_gradient(
            weights, before, start, target, real, state[:before.shape[1]], length * token.shape[1])
        optimizer.step(gradient)
    return int((token >= 0).sum())


def log_likelihoods(weights, texts: list[np.ndarray], lane_count: int = 512, window: int = 65_536) -> np.ndarray:
    """Natural log probability of each whole text; the state is carried from window to window.

    A window has about ``window`` tokens; fewer lanes make longer windows.
    """
    found, (token, number) = np.zeros(len(texts)), lanes(texts, lane_count)
    length = -(-window // token.shape[1])
    state = np.zeros((token.shape[1], len(weights["state"])), np.float32)
    for before, start, target, real, text in windows(token, number, length):
        states, _ = run_window(weights, before, start, state[:before.shape[1]])
        state = states[-1]
        scores, _ = token_scores(weights, _rows(states, real)[0], target[real])
        found += np.bincount(text[real], scores, len(texts))
    return found
