"""A small causal self-attention model over subword ids, in numpy.

The model predicts the class of the next id. Frequent ids are classes of
their own; the others share classes by frequency and by whether they end a
word. Attention corrects the odds that a class follows the previous id's class.
Within a class, frequent ids have their share of what followed that previous
class; the others have their share of the class. All these shares are counted
over the whole training text.

Texts are read in overlapping windows. Each window scores its last ``STEP``
ids once, with at least ``WINDOW - STEP`` earlier ids as context.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

WINDOW, STEP = 32, 24
WIDTH, HIDDEN = 16, 64
#: Windows in one training step.
BATCH = 128
KNOWN_IDS = 2046
PAD, BEGIN = KNOWN_IDS + 1, KNOWN_IDS + 2
OWN_CLASS, BINS = 96, 16
CLASSES = OWN_CLASS + 2 * BINS
#: Larger logarithms would overflow.
MOST = np.float32(80)
#: Hides later ids from each of the scored places.
HIDE = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)[WINDOW - STEP :]


def id_classes(counts: np.ndarray, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(inputs, classes, shares)`` of every id, from its count in the training
    text: its row among the embeddings (0: rare), its class, and its share of
    the class."""
    order = np.argsort(-counts, kind="stable")
    inputs = np.zeros(len(counts), np.int32)
    inputs[order[:KNOWN_IDS]] = np.arange(1, min(KNOWN_IDS, len(counts)) + 1)
    classes = np.empty(len(counts), np.int32)
    classes[order[:OWN_CLASS]] = np.arange(min(OWN_CLASS, len(counts)))
    rest = order[OWN_CLASS:]
    smoothed = counts + 0.5
    if len(rest):
        upto = np.cumsum(smoothed[rest])
        classes[rest] = OWN_CLASS + 2 * np.minimum((BINS * upto / upto[-1]).astype(int), BINS - 1) + ends_word[rest]
    totals = np.bincount(classes, smoothed, minlength=CLASSES)
    return inputs, classes, smoothed / totals[classes]


def windows(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(context, target, text)``: for each window the places in ``ids`` of
    the ids read (-1: before the text, -2: its begin) and of those scored (-1:
    past the end), and the window's text."""
    sizes = np.diff(ends)
    counts = -(-sizes // STEP)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(text)) - (np.cumsum(counts) - counts)[text]) * STEP
    read = start[:, None] + np.arange(STEP - WINDOW, STEP) - 1
    scored = start[:, None] + np.arange(STEP)
    context = np.where(read >= 0, np.minimum(read, sizes[text][:, None] - 1) + ends[text][:, None], np.where(read == -1, -2, -1))
    return context, np.where(scored < sizes[text][:, None], scored + ends[text][:, None], -1), text


@dataclass
class AttentionModel:
    inputs: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    weights: dict[str, np.ndarray]

    #: log10 share of a frequent id within its class, by the class before it.
    followers: np.ndarray
    #: Natural logarithm of the odds of each class, by the class before it.
    odds: np.ndarray
    #: Windows of training text that the weights learned from.
    trained: int = 0

    @classmethod
    def start(cls, counts: np.ndarray, ends_word: np.ndarray) -> AttentionModel:
        inputs, classes, shares = id_classes(counts, ends_word)
        rng = np.random.default_rng(0)
        shapes = {"ids": (BEGIN + 1, WIDTH), "places": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH), "up": (WIDTH, HIDDEN), "down": (HIDDEN, WIDTH), "out": (WIDTH, CLASSES)}
        weights = {k: (rng.standard_normal(s) * (0.3 if k == "ids" else 0.5 / np.sqrt(s[0]))).astype(np.float32) for k, s in shapes.items()}
        weights["out"] *= np.float32(0.1)
        return cls(inputs, classes, shares, weights, np.zeros(0), np.zeros(0))

    def count_pairs(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each embedding row's id followed each class, flat. Rare
        ids are counted by class, in rows behind those of the frequent ids."""
        before = np.append(CLASSES, self.classes[ids[:-1]]) if len(ids) else np.zeros(0, np.int64)
        before[ends[:-1][ends[:-1] < ends[1:]]] = CLASSES
        rows = np.where(self.inputs[ids] > 0, self.inputs[ids] - 1, KNOWN_IDS + self.classes[ids])
        return np.bincount(before * (KNOWN_IDS + CLASSES) + rows, minlength=(CLASSES + 1) * (KNOWN_IDS + CLASSES))

    def use_pairs(self, pairs: np.ndarray, weight: float = 20.0) -> None:
        """Sets ``followers`` and ``odds``; ``weight`` is how many observations
        the shares without regard to the class before count for."""
        pairs = pairs.reshape(CLASSES + 1, -1)
        ids = np.zeros(KNOWN_IDS, np.int64)
        frequent = np.flatnonzero(self.inputs)
        ids[self.inputs[frequent] - 1] = frequent
        group = np.append(self.classes[ids], np.arange(CLASSES))
        group[len(frequent) : KNOWN_IDS] = 0  # a small vocabulary leaves rows unused
        totals = np.stack([np.bincount(group, row, minlength=CLASSES) for row in pairs])
        overall = totals.sum(axis=0) + 0.5
        self.odds = np.log((totals + weight * overall / overall.sum()) / (totals.sum(axis=1, keepdims=True) + weight)).astype(np.float32)
        share = (pairs[:, :KNOWN_IDS] + weight * self.shares[ids]) / (totals[:, group[:KNOWN_IDS]] + weight)
        # What frequent ids leave over goes to the rare ones of the class.
        taken = np.zeros((CLASSES + 1, CLASSES))
        plain = np.bincount(self.classes, np.where(self.inputs > 0, 0, self.shares), minlength=CLASSES)
        taken[:] = (pairs[:, KNOWN_IDS:] + weight * plain) / (totals + weight)
        with np.errstate(divide="ignore", invalid="ignore"):
            rest = np.where(plain > 0, taken / plain, 1)
            self.followers = np.log10(np.hstack([rest, share])).astype(np.float32)

    def read(self, ids: np.ndarray, context: np.ndarray) -> np.ndarray:
        return np.where(context >= 0, self.inputs[ids[np.maximum(context, 0)]], np.where(context == -2, BEGIN, PAD))

    def before(self, ids: np.ndarray, context: np.ndarray) -> np.ndarray:
        """The class before each scored place."""
        last = context[:, WINDOW - STEP :]
        return np.where(last >= 0, self.classes[ids[np.maximum(last, 0)]], CLASSES)

    def forward(self, x: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """Odds of the classes at the scored places, their logarithms
        (natural), their sums, and what the gradients need."""
        w = self.weights
        h = w["ids"][x] + w["places"]
        last = np.ascontiguousarray(h[:, WINDOW - STEP :])
        q, k, v = last @ w["q"] * np.float32(WIDTH**-0.5), h @ w["k"], h @ w["v"]
        a = q @ k.transpose(0, 2, 1)
        a += HIDE
        a += np.where(x == PAD, np.float32(-1e9), np.float32(0))[:, None]
        np.exp(np.minimum(a, MOST, out=a), out=a)
        a /= a.sum(axis=2, keepdims=True)
        r = last + a @ v
        z = np.maximum(r @ w["up"], 0)
        y = r + z @ w["down"]
        logs = (y.reshape(-1, WIDTH) @ w["out"]).reshape(*y.shape[:2], CLASSES)
        logs += self.odds[before]
        p = np.exp(np.minimum(logs, MOST, out=logs))
        return p, logs, p.sum(axis=2), h, q, k, v, a, r, z, y

    def gradients(self, x: np.ndarray, before: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean loss; ``target`` has classes, -1 where none."""
        w = self.weights
        d, _, total, h, q, k, v, a, r, z, y = self.forward(x, before)
        scored = target >= 0
        d *= (scored / (total * np.float32(scored.sum())))[:, :, None].astype(np.float32)
        i, j = np.nonzero(scored)
        d[i, j, target[i, j]] -= np.float32(1 / len(i))
        flat = lambda m, n: m.reshape(-1, m.shape[-1]).T @ n.reshape(-1, n.shape[-1])
        g = {"out": flat(y, d)}
        dy = (d.reshape(-1, CLASSES) @ w["out"].T).reshape(y.shape)
        g["down"] = flat(z, dy)
        dz = (dy @ w["down"].T) * (z > 0)
        g["up"] = flat(r, dz)
        dr = dy + dz @ w["up"].T
        da = dr @ v.transpose(0, 2, 1)
        dv = a.transpose(0, 2, 1) @ dr
        da -= (a * da).sum(axis=2, keepdims=True)
        da *= a
        dq, dk = (da @ k) * np.float32(WIDTH**-0.5), da.transpose(0, 2, 1) @ q
        g |= {"q": flat(h[:, WINDOW - STEP :], dq), "k": flat(h, dk), "v": flat(h, dv)}
        dh = dk @ w["k"].T + dv @ w["v"].T
        dh[:, WINDOW - STEP :] += dr + dq @ w["q"].T
        g["places"] = dh.sum(axis=0)
        cells = x.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
        g["ids"] = np.bincount(cells.ravel(), dh.ravel(), minlength=w["ids"].size).reshape(-1, WIDTH).astype(np.float32)
        return g

    def train(self, parts: Iterable[tuple[np.ndarray, np.ndarray]], rate: float, passes: int = 1, batch: int = BATCH) -> int:
        """Adam over all windows of the texts, in random order within each part
        ``(ids, ends)``; returns how many windows there were."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        seen = t = 0
        for ids, ends in parts:
            context, target, _ = windows(ids, ends)
            seen += len(context)
            for order in (rng.permutation(len(context)) for _ in range(passes)):
                for i in range(0, len(order), batch):
                    at, t = order[i : i + batch], t + 1
                    goal = np.where(target[at] >= 0, self.classes[ids[np.maximum(target[at], 0)]], -1)
                    for k, g in self.gradients(self.read(ids, context[at]), self.before(ids, context[at]), goal).items():
                        mean[k] += np.float32(0.1) * (g - mean[k])
                        square[k] += np.float32(0.01) * (g * g - square[k])
                        scale = np.sqrt(square[k] * np.float32(1 / (1 - 0.99**t))) + np.float32(1e-8)
                        self.weights[k] -= np.float32(rate / (1 - 0.9**t)) * mean[k] / scale
        return seen

    def score(self, ids: np.ndarray, ends: np.ndarray, at_once: int = 128) -> np.ndarray:
        """log10 probability of each text. So few windows at once stay in the
        processor's cache."""
        scores = np.zeros(len(ends) - 1)
        context, target, text = windows(ids, ends)
        for i in range(0, len(context), at_once):
            part = slice(i, i + at_once)
            before = self.before(ids, context[part])
            _, logs, total = self.forward(self.read(ids, context[part]), before)[:3]
            goal = ids[np.maximum(target[part], 0)]
            klass, row = self.classes[goal], self.inputs[goal]
            found = (np.take_along_axis(logs, klass[:, :, None], 2)[:, :, 0] - np.log(total)) / np.log(10)
            found += self.followers[before, np.where(row > 0, CLASSES + row - 1, klass)]
            found += np.where(row > 0, 0, np.log10(self.shares[goal]))
            scores += np.bincount(text[part], np.where(target[part] >= 0, found, 0).sum(axis=1), minlength=len(scores))
        return scores
