"""A small gated recurrent language model in numpy, with a softmax factored into word classes."""

from __future__ import annotations

import numpy as np

CLASSES = 64
CLASS_WORDS = 64
VOCABULARY = CLASSES * CLASS_WORDS
HIDDEN = 32
#: Words between two truncations of the gradient.
WINDOW = 16
#: Parallel streams in training.
STREAMS = 64
BUFFER_ROWS = 60_000


def initial_weights(frequencies: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Small random weights whose output starts at the words' frequencies (one per word id)."""
    rng = np.random.default_rng(seed)
    logs = np.log(np.maximum(frequencies, 0.5) / frequencies.sum()).reshape(CLASSES, CLASS_WORDS)
    by_class = np.log(np.exp(logs).sum(1))
    weights = {
        "input": rng.normal(0, 0.1, (VOCABULARY, 3 * HIDDEN)),
        "recur": rng.normal(0, 1 / np.sqrt(HIDDEN), (HIDDEN, 3 * HIDDEN)),
        "bias": np.zeros(3 * HIDDEN),
        "class": rng.normal(0, 0.05, (HIDDEN, CLASSES)),
        "class_bias": by_class,
        "word": rng.normal(0, 0.05, (CLASSES, HIDDEN, CLASS_WORDS)),
        "word_bias": logs - by_class[:, None],
    }
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _step(w: dict, words: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the recurrent unit: (new state, update gate, reset gate, candidate, its recurrent part)."""
    given, back = w["input"][words] + w["bias"], h @ w["recur"]
    gates = _sigmoid(given[:, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
    z, r, part = gates[:, :HIDDEN], gates[:, HIDDEN:], back[:, 2 * HIDDEN :]
    n = np.tanh(given[:, 2 * HIDDEN :] + r * part)
    return n + z * (h - n), z, r, n, part


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def _by_class(words: np.ndarray):
    """(class, rows) for each class among the words."""
    classes = words // CLASS_WORDS
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    return ((c, order[a:b]) for c, (a, b) in enumerate(zip(edges, edges[1:])) if b > a)


def log_probabilities(w: dict, states: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Natural log probability of each word after the state beside it."""
    found = _log_softmax(states @ w["class"] + w["class_bias"])[np.arange(len(words)), words // CLASS_WORDS]
    for c, rows in _by_class(words):
        inside = _log_softmax(states[rows] @ w["word"][c] + w["word_bias"][c])
        found[rows] += inside[np.arange(len(rows)), words[rows] % CLASS_WORDS]
    return found


def score_texts(w: dict, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each text, given as word ids that end with the end mark.

    All texts advance together, longest first; their states carry on to their ends.
    """
    total = np.zeros(len(texts))
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[k]) for k in order])
    if not len(texts) or not lengths[0]:
        return total
    flat = np.concatenate([texts[k] for k in order])
    begins = np.cumsum(lengths) - lengths
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than each step
    h = np.zeros((len(texts), HIDDEN), np.float32)
    states, words, rows, held = [], [], [], 0
    for t, n in enumerate(active.tolist()):
        h, now = h[:n], flat[begins[:n] + t]
        states.append(h)
        words.append(now)
        rows.append(order[:n])
        held += n
        h = _step(w, now, h)[0]
        if held >= BUFFER_ROWS or t == len(active) - 1:
            found = log_probabilities(w, np.concatenate(states), np.concatenate(words))
            total += np.bincount(np.concatenate(rows), found, len(texts))
            states, words, rows, held = [], [], [], 0
    return total


class Trainer:
    """Truncated backpropagation through time with Adagrad steps."""

    def __init__(self, weights: dict[str, np.ndarray], end: int, rate: float = 0.08):
        self.w = {name: v.copy() for name, v in weights.items()}
        self.squares = {name: np.full_like(v, 1e-3) for name, v in weights.items()}
        self.end, self.rate = end, rate

    def learn(self, words: np.ndarray) -> None:
        """Learn from texts in a row; the state starts anew after each end mark."""
        length = len(words) // STREAMS
        if length < 2:
            return
        streams = words[: length * STREAMS].reshape(STREAMS, length).T
        h = np.zeros((STREAMS, HIDDEN), np.float32)
        for t in range(0, length, WINDOW):
            h = self._window(streams[t : t + WINDOW], h)

    def _window(self, words: np.ndarray, h: np.ndarray) -> np.ndarray:
        w, steps = self.w, []
        for now in words:
            after, z, r, n, part = _step(w, now, h)
            steps.append((h, z, r, n, part))
            h = after * (now != self.end)[:, None]
        states, flat = np.concatenate([s[0] for s in steps]), words.ravel()
        error = np.exp(_log_softmax(states @ w["class"] + w["class_bias"]))
        error[np.arange(len(flat)), flat // CLASS_WORDS] -= 1
        back = error @ w["class"].T
        for c, mine in _by_class(flat):
            inside = np.exp(_log_softmax(states[mine] @ w["word"][c] + w["word_bias"][c]))
            inside[np.arange(len(mine)), flat[mine] % CLASS_WORDS] -= 1
            back[mine] += inside @ w["word"][c].T
            self._descend("word", states[mine].T @ inside, c)
            self._descend("word_bias", inside.sum(0), c)
        self._descend("class", states.T @ error)
        self._descend("class_bias", error.sum(0))
        back = back.reshape(len(words), STREAMS, HIDDEN)
        given = np.empty((len(words), STREAMS, 3 * HIDDEN), np.float32)
        recurrent, dh = np.empty_like(given), np.zeros_like(h)
        for t in range(len(words) - 1, -1, -1):
            before, z, r, n, part = steps[t]
            dh = dh * (words[t] != self.end)[:, None]
            dn = dh * (1 - z) * (1 - n * n)
            dz = dh * (before - n) * z * (1 - z)
            dr = dn * part * r * (1 - r)
            given[t] = np.concatenate([dz, dr, dn], 1)
            recurrent[t] = np.concatenate([dz, dr, dn * r], 1)
            dh = dh * z + recurrent[t] @ w["recur"].T + back[t]
        given = given.reshape(len(flat), -1)
        order = np.argsort(flat, kind="stable")
        met, begins = np.unique(flat[order], return_index=True)
        self._descend("input", np.add.reduceat(given[order], begins), met)
        self._descend("bias", given.sum(0))
        self._descend("recur", states.T @ recurrent.reshape(len(flat), -1))
        return h

    def _descend(self, name: str, grad: np.ndarray, at=slice(None)) -> None:
        """One Adagrad step of the weights at ``at``; all others have no gradient and stay."""
        grad = np.clip(grad / STREAMS, -1, 1)
        self.squares[name][at] += grad * grad
        self.w[name][at] -= self.rate * grad / np.sqrt(self.squares[name][at])
