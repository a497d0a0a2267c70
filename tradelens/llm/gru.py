"""A small gated recurrent language model in numpy.

Tokens are numbers below ``CLASSES * WIDTH``, the frequent ones first. The
output softmax is factored: first the class of the next token, then the token
within its class. Texts run side by side, longest first, and keep their state
from one window of steps to the next, so a text counts as a whole however
long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CLASSES, WIDTH, HIDDEN, STEPS = 32, 32, 24, 32
#: Steps after which a long text starts anew in training; scoring runs through whole texts.
PIECE = 1024
#: Positions whose choices are worked out together, few enough for a core's cache.
CHUNK = 1024
NAMES = ("inputs", "gates", "change", "classes", "class_bias", "words", "word_bias")


def new_model(counts: np.ndarray) -> dict[str, np.ndarray]:
    """A model that starts from the frequencies of the tokens."""
    rng = np.random.default_rng(0)
    share = np.zeros(CLASSES * WIDTH)
    share[: len(counts)] = counts
    share = (share + 0.01).reshape(CLASSES, WIDTH)
    draw = lambda n, parts: rng.normal(0, 0.1, (n, parts, HIDDEN)).astype(np.float32).transpose(1, 0, 2).copy()
    return {
        "inputs": draw(CLASSES * WIDTH, 3),
        "gates": draw(HIDDEN, 2),
        "change": draw(HIDDEN, 1)[0],
        "classes": np.zeros((HIDDEN, CLASSES), np.float32),
        "class_bias": np.log(share.sum(1) / share.sum()).astype(np.float32),
        "words": np.zeros((CLASSES, HIDDEN, WIDTH), np.float32),
        "word_bias": np.log(share / share.sum(1, keepdims=True)).astype(np.float32),
    }


def _step(model: dict, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state of each text after its token, and the gates and the change that led to it."""
    inputs = model["inputs"].take(tokens, 1)
    gates = state @ model["gates"]
    gates += inputs[:2]
    np.exp(np.negative(gates, out=gates), out=gates)
    gates += 1
    keep, reset = np.reciprocal(gates, out=gates)
    new = (reset * state) @ model["change"]
    new += inputs[2]
    np.tanh(new, out=new)
    after = state - new
    after *= keep
    after += new
    return after, keep, reset, new


def _choose(weights: np.ndarray, bias: np.ndarray, states: np.ndarray, targets: np.ndarray, found: np.ndarray, slopes: tuple[np.ndarray, ...] | None) -> None:
    """Add the log-probability of each target to ``found``, and the loss's slopes by weights, bias and state to ``slopes``.

    Every position has a column, as sums over the choices are much faster down the columns.
    """
    for begin in range(0, len(states), CHUNK):
        part = slice(begin, begin + CHUNK)
        share = weights.T @ states[part].T
        share += bias[:, None]
        share -= share.max(0)
        chosen = targets[part], np.arange(share.shape[1])
        logs = share[chosen]
        total = np.exp(share, out=share).sum(0)
        found[part] += logs - np.log(total)
        if slopes is not None:
            share /= total
            share[chosen] -= 1
            by_weights, by_bias, by_state = slopes
            by_weights += states[part].T @ share.T
            by_bias += share.sum(1)
            by_state[part] += share.T @ weights.T


def _by_class(rising: np.ndarray) -> list[tuple[int, slice]]:
    """Each class that occurs among tokens in rising order, and where."""
    ends = np.searchsorted(rising, np.arange(CLASSES + 1) * WIDTH)
    return [(c, slice(ends[c], ends[c + 1])) for c in np.flatnonzero(np.diff(ends))]


def _outputs(model: dict, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each target after its state, targets in rising order; with ``slopes``, also the loss's slope by state."""
    found = np.zeros(len(targets), np.float32)
    back = None if slopes is None else np.zeros_like(states)
    _choose(model["classes"], model["class_bias"], states, targets // WIDTH, found, slopes and (slopes["classes"], slopes["class_bias"], back))
    for c, own in _by_class(targets):
        learnt = slopes and (slopes["words"][c], slopes["word_bias"][c], back[own])
        _choose(model["words"][c], model["word_bias"][c], states[own], targets[own] % WIDTH, found[own], learnt)
    return found, back


def _windows(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """(texts by falling length, first step, running texts at each step) for windows of all texts side by side."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    rising = np.sort(sizes)
    for begin in range(0, int(rising[-1]) if len(rising) else 0, STEPS):
        steps = np.arange(begin, min(begin + STEPS, int(rising[-1])))
        yield order, begin, len(sizes) - np.searchsorted(rising, steps, "right")


def score_texts(model: dict, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text, given as the tokens between two of the ``bounds``."""
    tokens = tokens.astype(np.int16)  # sorted several times faster
    total = np.zeros(len(bounds) - 1)
    state = np.zeros((len(total), HIDDEN), np.float32)
    for order, begin, running in _windows(bounds):
        places = bounds[order[: running[0]]] + begin
        states, targets = [], []
        for step, n in enumerate(running):
            states.append(state[:n])
            targets.append(tokens[places[:n] + step])
            state = _step(model, targets[-1], states[-1])[0]
        targets = np.concatenate(targets)
        rising = np.argsort(targets, kind="stable")
        found, _ = _outputs(model, np.concatenate(states).take(rising, 0), targets[rising])
        total += np.bincount(np.concatenate([order[:n] for n in running])[rising], found, len(total))
    return total


def _pieces(bounds: np.ndarray) -> np.ndarray:
    """``bounds`` with more of them within long texts, so that none takes over :data:`PIECE` steps."""
    n = np.maximum(-(-np.diff(bounds) // PIECE), 1)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.append(np.repeat(bounds[:-1], n) + within * PIECE, bounds[-1])


def train_texts(model: dict, memory: dict, tokens: np.ndarray, bounds: np.ndarray, rate: float = 0.05) -> None:
    """One pass over all tokens in place: truncated backpropagation through each window, steps by Adagrad.

    Long texts are learnt in pieces side by side. What does not depend on the next step is computed for a whole window at once.
    """
    tokens, bounds = tokens.astype(np.int16), _pieces(bounds)
    state = np.zeros((len(bounds) - 1, HIDDEN), np.float32)
    for order, begin, running in _windows(bounds):
        places = bounds[order[: running[0]]] + begin
        steps, targets = [], []
        for step, n in enumerate(running):
            before = state[:n]
            targets.append(tokens[places[:n] + step])
            state, *gates = _step(model, targets[-1], before)
            steps.append((before, *gates))
        targets = np.concatenate(targets)
        rising = np.argsort(targets, kind="stable")
        slopes = {name: np.zeros_like(model[name]) for name in NAMES}
        direct = np.empty((len(targets), HIDDEN), np.float32)
        _, direct[rising] = _outputs(model, np.concatenate([before for before, *_ in steps]).take(rising, 0), targets[rising], slopes)

        by_input = np.empty((3, len(targets), HIDDEN), np.float32)
        gates_back, change_back = model["gates"].transpose(0, 2, 1).copy(), model["change"].T.copy()
        back, end = np.zeros((running[0], HIDDEN), np.float32), len(targets)
        for before, keep, reset, new in reversed(steps):
            at, out = slice(end - len(before), end), back[: len(before)]
            end = at.start
            by_keep, by_reset, change = by_input[:, at]
            lose, kept = 1 - keep, reset * before
            np.multiply(new, new, out=change)
            np.subtract(1, change, out=change)
            change *= lose
            change *= out
            out *= keep
            np.subtract(before, new, out=by_keep)
            by_keep *= lose
            by_keep *= out
            through = change @ change_back
            through *= reset
            np.subtract(before, kept, out=by_reset)
            by_reset *= through
            slopes["change"] += kept.T @ change
            slopes["gates"] += before.T @ by_input[:2, at]
            out += through
            out += by_keep @ gates_back[0]
            out += by_reset @ gates_back[1]
            out += direct[at]
        for c, own in _by_class(targets[rising]):
            inputs = np.arange(c * WIDTH, (c + 1) * WIDTH, dtype=np.int16)
            for first in range(own.start, own.stop, CHUNK):
                rows = rising[first : min(first + CHUNK, own.stop)]
                slopes["inputs"][:, inputs] += (inputs[:, None] == targets[rows]).astype(np.float32) @ by_input.take(rows, 1)
        for name in NAMES:
            slope = slopes[name] / len(targets)
            memory[name] += slope * slope
            model[name] -= rate * slope / (np.sqrt(memory[name]) + 1e-6)
