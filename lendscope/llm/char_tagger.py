"""Character-level bidirectional LSTM with CRF transitions, trained and applied in NumPy.

Works on batches of equally long windows of character codes.
"""

from __future__ import annotations

import numpy as np

CODES = 130
_OTHER_LETTER, _OTHER = 128, 129


def codes(text: str, size: int) -> np.ndarray:
    """Character codes of ``text``, padded to ``size``; ASCII stands for itself."""
    out = np.zeros(size, dtype=np.int64)
    out[:len(text)] = [ord(c) if ord(c) < 128 else _OTHER_LETTER if c.isalpha() else _OTHER for c in text]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class CharTagger:
    """Assigns one of ``tags`` tags to every character; tag 0 means outside."""

    def __init__(self, tags: int, hidden: int = 24, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.15, shape).astype(np.float32)

        self.weights = {"out": start(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "moves": start(tags, tags)}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = start(CODES, 4 * hidden)
            self.weights[f"{side}_in"][:, hidden:2 * hidden] += 1  # remember by default
            self.weights[f"{side}_state"] = start(hidden, 4 * hidden)

    def _run(self, side: str, ids: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each character; with ``keep``, also what the gradient needs."""
        n, size, trace = self.hidden, ids.shape[1], []
        state = cell = np.zeros((len(ids), n), np.float32)
        states = np.empty((len(ids), size, n), np.float32)
        inputs, recurrent = self.weights[f"{side}_in"], self.weights[f"{side}_state"]
        for t in range(size) if side == "ahead" else range(size - 1, -1, -1):
            z = inputs[ids[:, t]] + state @ recurrent
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            previous = (state, cell)
            cell = gates[:, n:2 * n] * cell + gates[:, :n] * new
            bent = np.tanh(cell)
            state = gates[:, 2 * n:] * bent
            states[:, t] = state
            if keep:
                trace.append((t, gates, new, bent, *previous))
        return states, trace

    def _run_back(self, side: str, ids: np.ndarray, trace: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        n, recurrent = self.hidden, self.weights[f"{side}_state"]
        to_state = np.zeros((len(ids), n), np.float32)
        to_cell = np.zeros_like(to_state)
        slopes = np.empty((*ids.shape, 4 * n), np.float32)
        state_slope = np.zeros_like(recurrent)
        for t, gates, new, bent, state, cell in reversed(trace):
            take, hold, show = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            of_state = slope[:, t] + to_state
            of_cell = to_cell + of_state * show * (1 - bent**2)
            z = np.concatenate([
                of_cell * new * take * (1 - take), of_cell * cell * hold * (1 - hold),
                of_state * bent * show * (1 - show), of_cell * take * (1 - new**2),
            ], axis=1)
            slopes[:, t] = z
            state_slope += state.T @ z
            to_state, to_cell = z @ recurrent.T, of_cell * hold
        flat = ids.ravel()
        one_hot = np.zeros((len(flat), CODES), np.float32)
        one_hot[np.arange(len(flat)), flat] = 1
        return {f"{side}_in": one_hot.T @ slopes.reshape(len(flat), -1), f"{side}_state": state_slope}

    def gradient(self, ids: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of whole tag sequences."""
        ahead, ahead_trace = self._run("ahead", ids, keep=True)
        back, back_trace = self._run("back", ids, keep=True)
        states = np.concatenate([ahead, back], axis=2)
        emit = states @ self.weights["out"] + self.weights["bias"]
        moves, (rows, size) = self.weights["moves"], ids.shape
        before, after = np.empty_like(emit), np.zeros_like(emit)
        before[:, 0] = emit[:, 0]
        for t in range(1, size):
            before[:, t] = emit[:, t] + _log_sum(before[:, t - 1, :, None] + moves, 1)
        for t in range(size - 2, -1, -1):
            after[:, t] = _log_sum(moves + (emit[:, t + 1] + after[:, t + 1])[:, None, :], 2)
        total = _log_sum(before[:, -1], 1)[:, None]
        emit_slope = np.exp(before + after - total[:, :, None])
        pairs = before[:, :-1, :, None] + moves + (emit + after)[:, 1:, None, :] - total[:, :, None, None]
        moves_slope = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(moves_slope, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        emit_slope[np.arange(rows)[:, None], np.arange(size), tags] -= 1
        emit_slope /= rows
        state_slope = emit_slope @ self.weights["out"].T
        return {
            "out": np.einsum("bth,btk->hk", states, emit_slope, optimize=True), "bias": emit_slope.sum(axis=(0, 1)),
            "moves": moves_slope / rows,
            **self._run_back("ahead", ids, ahead_trace, state_slope[:, :, :self.hidden]),
            **self._run_back("back", ids, back_trace, state_slope[:, :, self.hidden:]),
        }

    def fit(self, ids: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.01, seed: int = 0) -> None:
        """Train with Adam on random batches; the rate falls linearly to zero."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(ids), min(batch, len(ids)))
            slopes = self.gradient(ids[rows], tags[rows])
            size = max(1.0, np.sqrt(sum(float((g**2).sum()) for g in slopes.values())) / 5)
            for k, g in slopes.items():
                g = g / size
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                move = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= (rate * (1 - (step - 1) / steps) * move).astype(np.float32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Most probable tag sequence of each window (Viterbi)."""
        states = np.concatenate([self._run("ahead", ids)[0], self._run("back", ids)[0]], axis=2)
        emit = states @ self.weights["out"] + self.weights["bias"]
        score, came = emit[:, 0], np.empty(emit.shape, np.int8)
        for t in range(1, ids.shape[1]):
            ways = score[:, :, None] + self.weights["moves"]
            came[:, t] = ways.argmax(axis=1)
            score = ways.max(axis=1) + emit[:, t]
        best = np.empty(ids.shape, np.int64)
        best[:, -1] = score.argmax(axis=1)
        rows = np.arange(len(ids))
        for t in range(ids.shape[1] - 1, 0, -1):
            best[:, t - 1] = came[rows, t, best[:, t]]
        return best
