"""A small text classifier in numpy: a two-way gated recurrent network with attention.

Each word enters as a vector of its own, if it is common enough, plus the mean
of the vectors of its three-character pieces.  One recurrent layer reads a
window of words forwards, one backwards.  Attention weighs their states, and the
weighted mean gives the window's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH, STATE, PIECES = 16, 8, 4096
WINDOW, STRIDE = 32, 16
BATCH = 512


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Vocabulary:
    """Distinct words of some texts: their entry in the word table and their character pieces."""

    entries: np.ndarray
    pieces: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, known: np.ndarray):
        """``known`` are the sorted hashes of common words; others share entry 0."""
        at = np.searchsorted(known, hashes)
        at[at == len(known)] = 0
        entries = np.where(known[at] == hashes, at + 1, 0) if len(known) else np.zeros(len(hashes), dtype=np.int64)
        # One piece around every byte; outside the word counts as a space.
        sizes = ends - starts
        heads = np.cumsum(sizes) - sizes
        place = np.repeat(starts - heads, sizes) + np.arange(int(sizes.sum()))
        low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
        middle = low[place]
        first, last = np.zeros(len(place), dtype=bool), np.zeros(len(place), dtype=bool)
        first[heads], last[heads + sizes - 1] = True, True
        before = np.where(first, 32, low[np.maximum(place - 1, 0)])
        after = np.where(last, 32, low[np.minimum(place + 1, len(low) - 1)])
        mixed = (before * np.uint32(0x9E3779B1) ^ middle * np.uint32(0x85EBCA6B) ^ after * np.uint32(0xC2B2AE35))
        pieces = (mixed * np.uint32(0x27D4EB2F) >> np.uint32(20)).astype(np.int64)
        return cls(entries, pieces, heads)

    def pick(self, words: np.ndarray) -> Vocabulary:
        sizes = np.diff(np.append(self.heads, len(self.pieces)))[words]
        heads = np.cumsum(sizes) - sizes
        place = np.repeat(self.heads[words] - heads, sizes) + np.arange(int(sizes.sum()))
        return Vocabulary(self.entries[words], self.pieces[place], heads)

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.heads, len(self.pieces))).astype(np.float32)


class Network:
    """Weights of the classifier and the passes through it."""

    def __init__(self, words: int, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {
            "words": np.zeros((words + 1, WIDTH), dtype=np.float32),
            "pieces": normal(PIECES, WIDTH, scale=0.3),
            "input": normal(2, WIDTH, 3 * STATE, scale=WIDTH**-0.5),
            "bias": np.zeros((2, 3 * STATE), dtype=np.float32),
            "state": normal(2, STATE, 3 * STATE, scale=STATE**-0.5),
            "attention": normal(2 * STATE, scale=0.3),
            "output": normal(2 * STATE, scale=0.3),
            "base": np.zeros(1, dtype=np.float32),
        }

    def word_vectors(self, vocabulary: Vocabulary) -> np.ndarray:
        pieces = np.add.reduceat(self.weights["pieces"][vocabulary.pieces], vocabulary.heads)
        return self.weights["words"][vocabulary.entries] + pieces / vocabulary.sizes()[:, None]

    def gate_inputs(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors @ self.weights["input"][way] + self.weights["bias"][way] for way in (0, 1)]

    def forward(self, gates: list[np.ndarray], ids: np.ndarray, filled: np.ndarray, keep: list | None = None):
        """Score windows: ``ids`` and ``filled`` are (words of a window, windows).

        ``filled`` is 0 where a window has no word.  With ``keep``, the values
        that the backward pass needs are added to it.
        """
        length, count = ids.shape
        states = np.zeros((length, count, 2 * STATE), dtype=np.float32)
        for way in (0, 1):
            state = np.zeros((count, STATE), dtype=np.float32)
            recurrent = self.weights["state"][way]
            for step in range(length) if way == 0 else range(length - 1, -1, -1):
                given = gates[way].take(ids[step], axis=0)
                own = state @ recurrent
                both = sigmoid(given[:, : 2 * STATE] + own[:, : 2 * STATE])
                update, reset = both[:, :STATE], both[:, STATE:]
                fresh = np.tanh(given[:, 2 * STATE :] + reset * own[:, 2 * STATE :])
                change = (1 - update) * filled[step][:, None]
                new = state + change * (fresh - state)
                if keep is not None:
                    keep.append((way, step, state, own, update, reset, fresh))
                state = new
                states[step, :, way * STATE : (way + 1) * STATE] = state
        focus = states @ self.weights["attention"]
        focus = np.exp(focus - focus.max(axis=0)) * filled
        focus /= np.maximum(focus.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnk->nk", focus, states)
        return pooled @ self.weights["output"] + self.weights["base"][0], states, focus, pooled

    def gradients(self, vocabulary: Vocabulary, ids: np.ndarray, filled: np.ndarray, labels: np.ndarray, weight: np.ndarray):
        """Gradient of the weighted log loss, by back-propagation through time."""
        w = self.weights
        vectors = self.word_vectors(vocabulary)
        keep: list = []
        scores, states, focus, pooled = self.forward(self.gate_inputs(vectors), ids, filled, keep)
        error = ((sigmoid(scores) - labels) * weight / len(labels)).astype(np.float32)
        found = {name: np.zeros_like(values) for name, values in w.items() if name not in ("words", "pieces")}
        found["output"], found["base"] = error @ pooled, error.sum(keepdims=True)
        d_pooled = error[:, None] * w["output"]
        d_focus = np.einsum("nk,tnk->tn", d_pooled, states)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        found["attention"] = np.einsum("tn,tnk->k", d_focus, states)
        d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * w["attention"]
        d_vectors = np.zeros_like(vectors)
        carried = [np.zeros((ids.shape[1], STATE), dtype=np.float32) for _ in (0, 1)]
        d_gates = [np.zeros((len(vectors), 3 * STATE), dtype=np.float32) for _ in (0, 1)]
        for way, step, state, own, update, reset, fresh in reversed(keep):
            d_new = carried[way] + d_states[step, :, way * STATE : (way + 1) * STATE]
            present = filled[step][:, None]
            change = (1 - update) * present
            d_fresh = d_new * change * (1 - fresh * fresh)
            d_update = -d_new * present * (fresh - state) * update * (1 - update)
            d_reset = d_fresh * own[:, 2 * STATE :] * reset * (1 - reset)
            d_own = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
            found["state"][way] += state.T @ d_own
            carried[way] = d_new * (1 - change) + d_own @ w["state"][way].T
            np.add.at(d_gates[way], ids[step], np.concatenate([d_update, d_reset, d_fresh], axis=1))
        for way in (0, 1):
            found["input"][way] = vectors.T @ d_gates[way]
            found["bias"][way] = d_gates[way].sum(axis=0)
            d_vectors += d_gates[way] @ w["input"][way].T
        found["words"] = np.zeros_like(w["words"])
        np.add.at(found["words"], vocabulary.entries, d_vectors)
        found["words"][0] = 0
        found["pieces"] = np.zeros_like(w["pieces"])
        sizes = vocabulary.sizes()
        np.add.at(found["pieces"], vocabulary.pieces, np.repeat(d_vectors / sizes[:, None], sizes.astype(np.int64), axis=0))
        return found

    def train(self, vocabulary: Vocabulary, ids: np.ndarray, filled: np.ndarray, labels: np.ndarray, rounds: int, seed: int = 6, batch: int = BATCH, rate: float = 0.01):
        """Fit by Adam on mini-batches; both labels weigh the same."""
        rng = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        mean = {name: np.zeros_like(values) for name, values in self.weights.items()}
        square = {name: np.zeros_like(values) for name, values in self.weights.items()}
        step, steps = 0, rounds * -(-len(labels) // batch)
        for _ in range(rounds):
            order = rng.permutation(len(labels))
            for start in range(0, len(order), batch):
                own = order[start : start + batch]
                words, local = np.unique(ids[:, own], return_inverse=True)
                found = self.gradients(
                    vocabulary.pick(words), local.reshape(len(ids), -1), filled[:, own], labels[own], weight[own]
                )
                step += 1
                pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for name, slope in found.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope * slope - square[name])
                    self.weights[name] -= (pace * mean[name] / (np.sqrt(square[name]) + 1e-7)).astype(np.float32)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of all overlapping windows of texts with ``counts`` words."""
    per_row = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    row = np.repeat(np.arange(len(counts)), per_row)
    number = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    return row, number * STRIDE
