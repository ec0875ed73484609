"""What each task of a booster fit does with its rows: histograms, splits agreed with all tasks, margins.

Every task holds its own rows as bin numbers.  Sums over all rows come from
``exchange``, which adds up arrays across tasks, so that all of them take the
same decisions and end with the same trees.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Exchange = Callable[[np.ndarray], np.ndarray]
PAIRED_ROWS = 5_000


@dataclass
class Rows:
    """Rows of one task: bin numbers (features x rows), truth, weight, and which rows serve for validation."""

    bins: np.ndarray
    truth: np.ndarray
    weight: np.ndarray
    held_out: np.ndarray


class Grower:
    """Grows one tree at a time from gradients: complex numbers of a row's slope and curvature, which add up in one pass.

    Only the features in use are counted.  ``pairs`` number the bins of two of
    them at once, so that large nodes are counted in half the steps.
    """

    def __init__(self, rows: Rows, bins: int, classes: int, settings, exchange: Exchange):
        self.rows, self.width, self.s, self.exchange = rows, bins, settings, exchange
        self.unit = bool((rows.weight == 1).all()) and classes == 1  # curvatures are all 1 and count the rows
        self.use(np.arange(len(rows.bins)))

    def use(self, features: np.ndarray) -> None:
        """Split on these features from now on."""
        self.used, self.pairs, bins = features, [], self.rows.bins
        if bins.shape[1] >= PAIRED_ROWS:
            kind = np.min_scalar_type(self.width ** 2)
            self.pairs = [bins[x] * kind.type(self.width) + bins[y] for x, y in zip(features[::2], features[1::2], strict=False)]

    def histogram(self, at: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
        """Sums of slopes, of curvatures and (unless those are 1) of rows per feature and bin."""
        return self.histograms([at], slope + 1j * curve)[0]

    def histograms(self, nodes: list[np.ndarray], gradient: np.ndarray) -> np.ndarray:
        """What :func:`histogram` gives for the rows of each node."""
        return self.planes(nodes, gradient[None])[0]

    def planes(self, nodes: list[np.ndarray], gradients: np.ndarray) -> np.ndarray:
        """What :func:`histograms` gives for each of several gradients, from one look at the bins."""
        width, kinds = self.width, len(gradients)
        sums = np.zeros((kinds, len(nodes), len(self.used), width), complex)
        rows = None if self.unit else np.zeros((len(nodes), len(self.used), width))
        small = [k for k, at in enumerate(nodes) if not self.pairs or len(at) < PAIRED_ROWS]
        for k in sorted({*range(len(nodes))} - {*small}):
            own = [x.take(nodes[k]) for x in gradients]
            for j, pair in enumerate(self.pairs):
                bins = pair.take(nodes[k], mode="clip").astype(np.intp)
                for out, values in zip(sums[:, k], own, strict=True):
                    both = np.zeros(width * width, complex)
                    np.add.at(both, bins, values)
                    both = both.reshape(width, width)
                    both.sum(axis=1, out=out[2 * j])
                    both.sum(axis=0, out=out[2 * j + 1])
                if rows is not None:
                    both = np.bincount(bins, minlength=width * width).reshape(width, width)
                    rows[k, 2 * j], rows[k, 2 * j + 1] = both.sum(axis=1), both.sum(axis=0)
            if len(self.used) % 2:
                bins = self.rows.bins[self.used[-1]].take(nodes[k], mode="clip").astype(np.intp)
                for out, values in zip(sums[:, k], own, strict=True):
                    np.add.at(out[-1], bins, values)
                if rows is not None:
                    rows[k, -1] = np.bincount(bins, minlength=width)
        if small:
            at, size = np.concatenate([nodes[k] for k in small]), len(small) * width
            own, first = [x.take(at) for x in gradients], np.repeat(np.arange(len(small)) * width, [len(nodes[k]) for k in small])
            for j, feature in enumerate(self.used):
                bins = self.rows.bins[feature].take(at, mode="clip") + first
                for out, values in zip(sums, own, strict=True):
                    found = np.zeros(size, complex)
                    np.add.at(found, bins, values)
                    out[small, j] = found.reshape(-1, width)
                if rows is not None:
                    rows[small, j] = np.bincount(bins, minlength=size).reshape(-1, width)
        parts = [sums.real, sums.imag] + ([] if rows is None else [np.broadcast_to(rows, sums.shape)])
        return np.stack(parts, axis=2)

    def _score(self, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
        kept = np.maximum(np.abs(slope) - self.s.l1, 0) if self.s.l1 else slope
        return kept * kept / np.maximum(curve + self.s.l2, 1e-12)

    def value(self, slope: float, curve: float) -> float:
        return -np.sign(slope) * max(abs(slope) - self.s.l1, 0.0) / max(curve + self.s.l2, 1e-12) * self.s.rate

    def best_splits(self, sums: np.ndarray) -> list[tuple[float, int, int, np.ndarray, np.ndarray]]:
        """Gain, feature and bin of each node's best split, and the sums on both sides; rows up to the bin go left."""
        left = np.cumsum(sums, axis=3)
        total = left[:, :, :1, -1:]
        right = total - left
        gain = self._score(left[:, 0], left[:, 1]) + self._score(right[:, 0], right[:, 1]) - self._score(total[:, 0], total[:, 1])
        gain[np.minimum(left[:, -1], right[:, -1]) < max(1, self.s.min_leaf_rows)] = -np.inf
        best = gain.reshape(len(gain), -1).argmax(axis=1)
        return [(float(gain[k, j, cut]), int(self.used[j]), int(cut), left[k, :, j, cut], right[k, :, j, cut])
                for k, (j, cut) in enumerate(zip(*np.divmod(best, self.width), strict=True))]

    def grow(self, gradient: np.ndarray, drawn: np.ndarray, others: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One tree, fitted to the ``drawn`` rows, and its value for every row of the task.

        The tree has rows of (feature or -1, bin, left, right, value, gain); the largest gains of a level split first.
        """
        tree = [[-1, 0, 0, 0, self.value(*root[:2, 0].sum(axis=1)), 0.0]]
        reached, level, sums, leaves, depth = {0: (drawn, others)}, [0], root[None], 1, 0
        while level and leaves < self.s.most_leaves and depth < self.s.most_depth:
            found = sorted(((*split, node, k) for k, (node, split) in enumerate(zip(level, self.best_splits(sums), strict=True))),
                           key=lambda x: (-x[0], x[-2]))
            pending = []
            for gain, feature, cut, left, right, node, k in found[: self.s.most_leaves - leaves]:
                if not gain > 1e-10:
                    break
                first = len(tree)
                tree[node] = [feature, cut, first, first + 1, tree[node][4], gain]
                tree += [[-1, 0, 0, 0, self.value(*side[:2]), 0.0] for side in (left, right)]
                leaves += 1
                reached[first], reached[first + 1] = zip(*[self._parted(at, feature, cut) for at in reached.pop(node)], strict=True)
                if max(left[-1], right[-1]) >= 2 * self.s.min_leaf_rows:
                    pending.append((k, first, int(right[-1] < left[-1]), (left[-1], right[-1])))
            depth, level = depth + 1, []
            if pending and leaves < self.s.most_leaves and depth < self.s.most_depth:
                small = self.exchange(self.histograms([reached[first + side][0] for _, first, side, _ in pending], gradient))
                parts = []
                for own, (k, first, side, counts) in zip(small, pending, strict=True):
                    for node, part in ((side, own), (1 - side, None)):
                        if counts[node] >= 2 * self.s.min_leaf_rows:
                            level.append(first + node)
                            parts.append(sums[k] - own if part is None else part)
                sums = np.stack(parts)
        out = np.empty(self.rows.bins.shape[1])
        for node, rows in reached.items():
            for at in rows:
                out[at] = tree[node][4]
        return np.array(tree), out

    def _parted(self, at: np.ndarray, feature: int, cut: int) -> tuple[np.ndarray, np.ndarray]:
        low = self.rows.bins[feature].take(at, mode="clip") <= cut
        return at.take(np.flatnonzero(low)), at.take(np.flatnonzero(~low))


def moments(truth: np.ndarray, margin: np.ndarray, metric: str) -> np.ndarray:
    """Sums over held-out rows from which :func:`metric_value` takes the metric."""
    if metric == "log_loss":
        shifted = margin - margin.max(axis=1, keepdims=True)
        loss = np.log(np.exp(shifted).sum(axis=1)) - shifted[np.arange(len(truth)), truth.astype(np.int64)]
        return np.array([len(truth), loss.sum(), 0, 0, 0, 0])
    p = margin[:, 0]
    if metric == "rmse":
        return np.array([len(p), ((p - truth) ** 2).sum(), 0, 0, 0, 0])
    return np.array([len(p), p.sum(), truth.sum(), p @ p, truth @ truth, p @ truth])


def metric_value(sums: np.ndarray, metric: str) -> float:
    """The metric, as a number of which more is better; NaN if it is undefined."""
    n, a, b, aa, bb, ab = sums
    if not n:
        return np.nan
    if metric != "pearson":
        return -a / n if metric == "log_loss" else -np.sqrt(a / n)
    spread = (aa - a * a / n) * (bb - b * b / n)
    return (ab - a * b / n) / np.sqrt(spread) if aa - a * a / n > 1e-12 * aa and spread > 0 else np.nan


def boost(rows: Rows, bins: int, classes: int, settings, exchange: Exchange, seed: int):
    """Add trees until the metric on held-out rows hasn't improved for ``patience`` rounds.

    Returns the start margins, the trees (``classes`` a round), the number of
    rounds kept and the metric after each round.
    """
    s, grower = settings, Grower(rows, bins, classes, settings, exchange)
    fitted, held = np.flatnonzero(~rows.held_out), np.flatnonzero(rows.held_out)
    draw, shared = np.random.default_rng([s.seed, seed]), np.random.default_rng(s.seed)
    hit = (rows.truth[:, None] == np.arange(classes)) if classes > 1 else rows.truth[:, None]
    sums = exchange(np.append((rows.weight[:, None] * hit)[fitted].sum(axis=0), rows.weight[fitted].sum()))
    start = sums[:-1] / max(sums[-1], 1e-300)
    start = np.log(np.maximum(start, 1e-12)) if classes > 1 else start
    margin = np.tile(start, (len(rows.truth), 1))
    trees, curve, best = [], [], 0
    metric = s.stop_metric if s.stop_metric != "none" else "rmse"
    for step in range(s.rounds + 1):
        taken = fitted.take(np.flatnonzero(draw.random(len(fitted)) < s.row_fraction)) if s.row_fraction < 1 else fitted
        grower.use(np.sort(shared.permutation(len(rows.bins))[: max(1, round(s.feature_fraction * len(rows.bins)))]))
        if classes > 1:
            share = np.exp(margin - margin.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            gradients = rows.weight[:, None] * (share - hit + 1j * (share * (1 - share)))
        else:
            gradients = rows.weight[:, None] * (margin - hit + 1j)
        gradients = np.ascontiguousarray(gradients.T)
        roots = grower.planes([taken], gradients)[:, 0]
        both = exchange(np.append(roots.ravel(), moments(rows.truth[held], margin[held], metric)))
        if step and s.stop_metric != "none":
            curve.append(metric_value(both[-6:], metric))
            if not np.isnan(curve[-1]) and (not best or curve[-1] > curve[best - 1]):
                best = step
            if step - best >= s.patience:
                break
        if step == s.rounds:
            break
        others = np.ones(len(rows.truth), bool)
        others[taken] = False
        others = np.flatnonzero(others)
        for k, root in enumerate(both[:-6].reshape(roots.shape)):
            tree, values = grower.grow(gradients[k], taken, others, root)
            trees.append(tree)
            margin[:, k] += values
    return start, trees, best or len(trees) // classes, curve
