"""A small causal self-attention model over subword ids, trained with numpy.

One attention layer and one hidden layer read the last ids and predict the next
id in steps: whether it begins a word, its class among those of that kind, and
within the class its share of the corpus.  Classes are groups of ids with
similar neighbours.  The first step is also the chance that a word ends, and
only the classes of one kind are worked out for each id.
"""

from __future__ import annotations

import numpy as np

#: Classes of word beginnings and of continuations.
BEGIN, INSIDE = 40, 24
#: Vector size, hidden size, ids in a window, and how many of them repeat the window before.
SIZE, HIDDEN, WINDOW, OVERLAP = 16, 32, 32, 8
CLASSES = BEGIN + INSIDE
#: Length of the vectors that describe an id's neighbours.
NEAR = 48
#: Largest exponent; keeps sums finite.
LIMIT = np.float32(60)
#: Classes of each kind: continuations, and word beginnings.
KINDS = (slice(BEGIN, CLASSES), slice(0, BEGIN))


def windows(length: int) -> np.ndarray:
    """First positions of the windows that cover a text of ``length`` ids."""
    return np.arange(0, max(1, length - OVERLAP), WINDOW - OVERLAP)


def projections(size: int, seed: int = 7) -> np.ndarray:
    """Random vectors of every id as a left and as a right neighbour; whole numbers, so that sums do not depend on order."""
    return np.rint(np.random.default_rng(seed).normal(size=(2, size, NEAR // 2)) * 64).astype(np.int32)


def add_neighbours(sums: np.ndarray, left: np.ndarray, right: np.ndarray, times: np.ndarray, vectors: np.ndarray) -> None:
    """Add to each id's row of ``sums`` the vectors of its left and right neighbours; pair k occurs ``times[k]`` times."""
    pairs, place = np.unique(left * len(sums) + right, return_inverse=True)
    times = np.bincount(place, times).astype(np.int64)
    left, right = np.divmod(pairs, len(sums))
    for k in range(0, len(pairs), 1 << 16):  # in parts, to need little memory
        part = slice(k, k + (1 << 16))
        for side, own, other in ((0, right[part], left[part]), (1, left[part], right[part])):
            order = np.argsort(own, kind="stable")
            keys = own[order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            half = slice(side * NEAR // 2, (side + 1) * NEAR // 2)
            sums[keys[first], half] += np.add.reduceat(vectors[side][other[order]] * times[part][order, None], first)


def group_ids(sums: np.ndarray, seen: np.ndarray, begins: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Class of every id of the vocabulary, by k-means on its neighbours' summed vectors; ``seen`` counts each id."""
    sums = (sums / np.sqrt(np.maximum(seen, 1))[:, None]).astype(np.float32)
    sums /= np.linalg.norm(sums, axis=1, keepdims=True) + 1e-6
    classes = np.where(begins, 0, BEGIN)
    for kind, first, n in ((begins, 0, BEGIN), (~begins, BEGIN, INSIDE)):
        known = np.flatnonzero(kind & (seen > 0))
        if len(known) <= n:
            classes[known] = first + np.arange(len(known))
            continue
        centres = sums[known[np.argsort(-seen[known], kind="stable")[:n]]].copy()
        for _ in range(rounds):
            own = (sums[known] @ centres.T).argmax(1)
            for k in range(n):
                if (mine := known[own == k]).size:
                    centre = (sums[mine] * seen[mine, None] ** 0.5).sum(0)
                    centres[k] = centre / (np.linalg.norm(centre) + 1e-6)
        classes[known] = first + own
    return classes


class Attention:
    """Weights of the model: :meth:`read` reads windows of ids, :meth:`chances` tells how likely the next ones were.

    The last column of the output weights tells whether the next id begins a word.
    """

    def __init__(self, vocabulary: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.normal(size=shape) * (0.5 / np.sqrt(shape[0]))).astype(np.float32)
        self.w = {"ids": (rng.normal(size=(vocabulary, SIZE)) * 0.3).astype(np.float32),
                  "places": make(WINDOW, SIZE), "query": make(SIZE, SIZE), "key": make(SIZE, SIZE),
                  "value": make(SIZE, SIZE), "up": make(2 * SIZE, HIDDEN), "out": make(HIDDEN, CLASSES + 1),
                  "bias": np.zeros(CLASSES + 1, np.float32)}
        self.seen = np.tri(WINDOW, dtype=np.float32)

    def read(self, ids: np.ndarray, skip: int = 0) -> tuple[np.ndarray, tuple]:
        """What the model knows after every id of windows ``ids``, and the steps to it for :meth:`backward`.

        The first ``skip`` ids of each window are seen by the others only.
        An id sees itself and those before it.  Sums run as products with ones, which is much
        faster than summing short rows.
        """
        w = self.w
        x = w["ids"][ids] + w["places"][: ids.shape[1]]
        k, v = x @ w["key"], x @ w["value"]
        x = x[:, skip:]
        q = x @ (w["query"] * np.float32(SIZE ** -0.5))
        a = q @ k.transpose(0, 2, 1)
        np.minimum(a, LIMIT, out=a)
        np.exp(a, out=a)
        a *= self.seen[skip: ids.shape[1], : ids.shape[1]]
        seen = a @ np.ones((ids.shape[1], 1), np.float32)
        both = np.concatenate([x, (a @ v) / seen], 2)
        h = np.maximum(both @ w["up"], 0)
        return h, (x, q, k, v, a, seen, both, h)

    def chances(self, h: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows ``h`` of :meth:`read`, the chance of each one's next class, and of a word beginning there."""
        out, bias = self.w["out"], self.w["bias"]
        begins = 1 / (1 + np.exp(-np.clip(h @ out[:, -1] + bias[-1], -LIMIT, LIMIT)))
        chance = np.empty_like(begins)
        for own, kind, share in ((target >= BEGIN, KINDS[0], 1 - begins), (target < BEGIN, KINDS[1], begins)):
            rows = np.flatnonzero(own)
            p = h[rows] @ np.ascontiguousarray(out[:, kind])
            p += bias[kind]
            np.minimum(p, LIMIT, out=p)
            np.exp(p, out=p)
            chance[rows] = share[rows] * p[np.arange(len(rows)), target[rows] - kind.start] / (p @ np.ones(p.shape[1], p.dtype))
        return chance, begins

    def loss(self, h: np.ndarray, target: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean log loss of the true classes, and its gradient by the outputs."""
        h, target, out, bias = h.reshape(-1, HIDDEN), target.ravel(), self.w["out"], self.w["bias"]
        p, begins = np.zeros((len(target), CLASSES + 1), h.dtype), target < BEGIN
        first = 1 / (1 + np.exp(-np.clip(h @ out[:, -1] + bias[-1], -LIMIT, LIMIT)))
        chance = np.where(begins, first, 1 - first)
        for own, kind in ((~begins, KINDS[0]), (begins, KINDS[1])):
            rows = np.flatnonzero(own)
            e = h[rows] @ np.ascontiguousarray(out[:, kind])
            e += bias[kind]
            np.minimum(e, LIMIT, out=e)
            np.exp(e, out=e)
            e /= e @ np.ones((e.shape[1], 1), e.dtype)
            at = np.arange(len(rows)), target[rows] - kind.start
            chance[rows] *= e[at]
            e[at] -= 1
            p[rows, kind] = e
        p[:, -1] = first - begins
        p /= len(target)
        return -np.log(chance + 1e-9).mean(), p

    def backward(self, ids: np.ndarray, p: np.ndarray, kept: tuple) -> dict:
        """Gradients of all weights, from the gradient ``p`` by the outputs."""
        w, (x, q, k, v, a, seen, both, h) = self.w, kept
        a = a / seen
        n = len(p)
        g = {"out": h.reshape(n, -1).T @ p, "bias": np.ones(n, p.dtype) @ p}
        dh = (p @ w["out"].T) * (h.reshape(n, -1) > 0)
        g["up"] = both.reshape(n, -1).T @ dh
        dboth = (dh @ w["up"].T).reshape(both.shape)
        dx, dread = dboth[..., :SIZE].copy(), dboth[..., SIZE:]
        da = dread @ v.transpose(0, 2, 1)
        dv = a.transpose(0, 2, 1) @ dread
        da = a * (da - (da * a).sum(2, keepdims=True)) * np.float32(SIZE ** -0.5)
        dq, dk = da @ k, da.transpose(0, 2, 1) @ q * np.float32(SIZE ** 0.5)
        for name, d in (("query", dq), ("key", dk), ("value", dv)):
            g[name] = x.reshape(n, -1).T @ d.reshape(n, -1)
            dx += (d.reshape(n, -1) @ w[name].T).reshape(dx.shape)
        g["places"] = np.zeros_like(w["places"])
        g["places"][:ids.shape[1]] = dx.sum(0)
        order = np.argsort(ids, axis=None, kind="stable")
        rows = ids.ravel()[order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        g["ids"], g["rows"] = np.add.reduceat(dx.reshape(n, -1)[order], first), rows[first]
        return g


class Adam:
    """Trains the weights of ``net`` step by step."""

    def __init__(self, net: Attention):
        self.net = net
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in net.w.items()} for _ in range(2))

    def step(self, ids: np.ndarray, target: np.ndarray, rate: float) -> None:
        """Learn from windows ``ids`` and the classes that follow each of their ids."""
        h, kept = self.net.read(ids)
        g = self.net.backward(ids, self.net.loss(h, target)[1], kept)
        rows = g.pop("rows")
        for name, d in g.items():
            at = rows if name == "ids" else slice(None)
            m = self.mean[name][at] = 0.9 * self.mean[name][at] + 0.1 * d
            s = self.square[name][at] = 0.99 * self.square[name][at] + 0.01 * d * d
            self.net.w[name][at] -= rate * m / (np.sqrt(s) + 1e-6)
