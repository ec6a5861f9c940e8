"""A small causal self-attention model over subword ids, in numpy.

One attention layer with a bias for each distance sees up to ``WINDOW`` ids and
predicts the next one among all ids of the vocabulary. Ids are the leaves of a
tree of three levels, so a prediction weighs three short lists of branches and
never the whole vocabulary; for the most frequent ids, whose first branch leads
to a single list, it weighs two. Ids that begin a word have branches of their own
at the first level, which tells how likely a word begins at a place.

Training is plain backpropagation with steps scaled by past gradients, where
each step changes only the rows of the tables that its windows touched.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WINDOW = 32
CONTEXT = 8  # ids that a window shares with the one before
SIZE = 16
BATCH = 64  # the fewest windows to learn from in one step
MOST = 512  # windows to learn from in one step
PART = 32  # windows that go through attention at once
ROWS = 1024  # ids whose branches are weighed at once; both stay in the processor's cache
BEGIN, END = 1, 2
PAST = np.tri(WINDOW, dtype=np.float32)
ONES = np.ones(WINDOW, np.float32)  # a product with them sums faster than sum()
DISTANCE = np.abs(np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW)))
NEVER = np.float32(-30)  # bias of a branch without ids
EXPONENT = np.float32(2**23 / np.log(2))
ZERO = np.float32(127 * 2**23 - 366_000)
LOW, HIGH = ZERO - 80 * EXPONENT, ZERO + 80 * EXPONENT


def odds(x: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """A positive curve within 3 % of exp(x), made from the bits of a floating-point number; changes ``x`` and fills ``bits``.

    It takes a fifth of the time of exp, and whatever is divided by its sum is a
    distribution all the same.
    """
    x *= EXPONENT
    x += ZERO
    return _from_bits(x, bits)


def _from_bits(x: np.ndarray, bits: np.ndarray) -> np.ndarray:
    np.copyto(bits, np.clip(x, LOW, HIGH, out=x), casting="unsafe")
    return bits.view(np.float32)


def _flat(m: np.ndarray) -> np.ndarray:
    return m.reshape(-1, m.shape[-1])


def _cross(narrow: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """``narrow.T @ wide``, multiplied the other way round, which is faster for many rows."""
    return (wide.T @ narrow).T


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a row of joined texts that overlapping windows start at, and where each window's text ends."""
    step = WINDOW - CONTEXT
    count = np.maximum(1, -(-(lengths - CONTEXT) // step))
    ends = np.cumsum(lengths)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(ends - lengths, count) + nth * step, np.repeat(ends, count)


def _weigh_branches(weights: np.ndarray, node: np.ndarray, seen: np.ndarray, raw: np.ndarray) -> list[tuple[int, int, int]]:
    """Fill ``raw`` with each row of ``seen`` times the weights of its node; (node, from, to) of each run of equal nodes."""
    edges = [0, *(np.flatnonzero(node[1:] != node[:-1]) + 1).tolist(), len(node)]
    runs = list(zip(node[edges[:-1]].tolist(), edges, edges[1:]))
    for group, a, b in runs:
        np.matmul(seen[a:b], weights[group], out=raw[a:b])
    return runs


class AttentionModel:
    def __init__(self, counts: np.ndarray, begins: np.ndarray, seed: int = 7):
        """``counts`` of each subword id in training texts, and whether the id begins a word."""
        rng, smooth = np.random.default_rng(seed), counts + 1.0
        orders = [np.flatnonzero(part)[np.argsort(-counts[part], kind="stable")] for part in (begins, ~begins)]
        def full(w: int) -> list[int]:
            return [-(-len(o) // w**2) for o in orders]

        self.width = width = next(w for w in range(4, len(counts) + 5) if sum(full(w)) <= w // 2 + 1)
        # Each part's most frequent ids fill branches that hold one list only; the others share full ones.
        short = (width - sum(full(width))) // 2
        self.begin_branches, leaf = short + full(width)[0], np.zeros(len(counts), np.int64)
        for part, at in zip(orders, (0, self.begin_branches)):
            few, nth = short * width, np.arange(len(part))
            leaf[part] = at * width**2 + np.where(nth < few, nth // width * width**2 + nth % width, short * width**2 + nth - few)
        self.single = np.isin(np.arange(width), [at + b for at in (0, self.begin_branches) for b in range(short)])
        self.node, self.child = leaf // width, leaf % width
        self.rank = _short(self.node)
        shares = np.bincount(leaf, smooth, width**3).reshape(width, width, width)

        def bias(weights: np.ndarray) -> np.ndarray:
            with np.errstate(divide="ignore", invalid="ignore"):
                return np.nan_to_num(np.maximum(np.log(weights / weights.sum(axis=-1, keepdims=True)), NEVER), nan=0).astype(np.float32)

        def make(*shape: int) -> np.ndarray:
            return rng.normal(0, SIZE**-0.5, shape).astype(np.float32)

        self.weights = {
            "embed": rng.normal(0, 0.5, (len(counts), SIZE)).astype(np.float32), "query": make(SIZE, SIZE), "key": make(SIZE, SIZE),
            "value": make(SIZE, SIZE), "out": make(SIZE, SIZE), "far": np.zeros(WINDOW, np.float32),
            # The last row of each branch's weights is its bias.
            "top": self._rows(np.zeros((1, SIZE, width)), bias(shares.sum(axis=(1, 2)))[None]),
            "middle": self._rows(np.zeros((width, SIZE, width)), bias(shares.sum(axis=2))),
            "leaf": self._rows(np.zeros((width**2, SIZE, width)), bias(shares).reshape(width**2, width)),
        }

    @staticmethod
    def _rows(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        return np.concatenate([weights, bias[:, None]], axis=1).astype(np.float32)

    def _levels(self, ids: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray, slice | np.ndarray]]:
        """For each level of the tree, the node where each id's path is, the branch that it takes, and which ids these are.

        Ids whose first branch leads to a single list have nothing to choose in the middle, so they are left out there.
        """
        node = self.node[ids]
        first, second = np.divmod(node, self.width)
        yield "top", np.zeros_like(node), first, slice(None)
        at = np.flatnonzero(~self.single[first])
        yield "middle", first[at], second[at], at
        yield "leaf", node, self.child[ids], slice(None)

    def _order(self, ids: np.ndarray) -> np.ndarray:
        """Places of the ids by their nodes, which also sorts the nodes of the other levels."""
        return np.argsort(self.rank[ids], kind="stable")

    def prepare(self) -> None:
        """Work out once what scoring needs of every id, and the tree's weights scaled for ``_from_bits``."""
        w = self.weights
        self.table = np.column_stack([
            w["embed"] @ w["query"] * np.float32(SIZE**-0.5 * EXPONENT), w["embed"] @ w["key"], w["embed"] @ w["value"] @ w["out"], w["embed"],
        ])
        self.far = w["far"][DISTANCE] * EXPONENT + ZERO
        self.tree = {level: w[level] * EXPONENT for level in ("top", "middle", "leaf")}
        for weights in self.tree.values():
            weights[:, -1] += ZERO
        shapes = [(4 * SIZE, np.float32), (SIZE, np.float32), (WINDOW, np.float32), (WINDOW, np.int32)]
        self.rooms = [np.empty((PART, WINDOW, size), kind) for size, kind in shapes]

    def _see(self, ids: np.ndarray, skip: int) -> np.ndarray:
        """What the tree weighs at each place but the first ``skip``, from the prepared tables.

        Results go to arrays that are used again: new ones cost more than the work.
        """
        found, mixed, a, bits = (room[:len(ids)] for room in self.rooms)
        np.take(self.table, ids, axis=0, out=found, mode="clip")
        q, k, v, x = (found[..., at:at + SIZE] for at in range(0, 4 * SIZE, SIZE))
        mixed, a, bits = mixed[:, skip:], a[:, skip:], bits[:, skip:]
        np.matmul(q[:, skip:], k.transpose(0, 2, 1), out=a)
        a += self.far[skip:]
        weights = _from_bits(a, bits)
        weights *= PAST[skip:]
        np.matmul(weights, v, out=mixed)
        mixed /= (weights @ ONES)[..., None]
        mixed += x[:, skip:]
        return np.tanh(mixed, out=mixed)

    def log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithms for every id of the joined texts, each scored once, after the ids before it.

        The first array has the id's own probability, the second that of any id that begins a word.
        """
        if not hasattr(self, "tree"):
            self.prepare()
        before = np.roll(ids, 1)
        before[np.cumsum(lengths) - lengths] = BEGIN
        start, end = windows(lengths)
        first = np.append(True, end[1:] != end[:-1])
        out = np.empty((2, len(ids)))
        # All places of a text's first window are new, and those after the shared ones in the others.
        for skip, (start, end) in ((0, (start[first], end[first])), (CONTEXT, (start[~first], end[~first]))):
            for at in range(0, len(start), 4 * MOST):
                place = start[at:at + 4 * MOST, None] + np.arange(WINDOW)
                new = np.flatnonzero(place[:, skip:] < end[at:at + 4 * MOST, None])
                earlier, seen = before[np.minimum(place, len(ids) - 1)], np.ones((len(place), WINDOW - skip, SIZE + 1), np.float32)
                for b in range(0, len(place), PART):
                    seen[b:b + PART, :, :SIZE] = self._see(earlier[b:b + PART], skip)
                place = place[:, skip:].ravel()[new]
                out[:, place] = self._weigh(ids[place], np.take(_flat(seen), new, axis=0))
        return out[0], out[1]

    def _weigh(self, ids: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probability of each id, and of any id that begins a word, where ``seen`` came before."""
        order = self._order(ids)
        seen, chance, begins = np.take(seen, order, axis=0), np.ones(len(ids)), np.ones(len(ids))
        raw, bits, rows = np.empty((ROWS, self.width), np.float32), np.empty((ROWS, self.width), np.int32), np.arange(ROWS)
        ones, first_branches = np.ones(self.width, np.float32), (np.arange(self.width) < self.begin_branches).astype(np.float32)
        for level, node, branch, at in self._levels(ids[order]):
            here, taken = seen[at], np.empty(len(node))
            for c in range(0, len(node), ROWS):
                d = min(c + ROWS, len(node))
                _weigh_branches(self.tree[level], node[c:d], here[c:d], raw)
                weights = _from_bits(raw[:d - c], bits[:d - c])
                total = weights @ ones
                taken[c:d] = weights[rows[:d - c], branch[c:d]] / total
                if level == "top":
                    begins[c:d] = weights @ first_branches / total
            chance[at] *= taken
        out = np.empty((2, len(ids)))
        out[:, order] = np.log(chance), np.log(np.minimum(begins, 1))
        return out

    def learn(self, ids: np.ndarray, target: np.ndarray, rate: float) -> float:
        """One step on windows [n, WINDOW] and the ids that follow each place; the mean loss.

        ``PART`` windows at a time go through attention and back, so that what they need stays in the processor's cache.
        """
        w, scale = self.weights, np.float32(SIZE**-0.5)
        joint, far = np.column_stack([w["query"] * scale, w["key"], w["value"]]), w["far"][DISTANCE]
        x, qkv, a, mixed, z, bits = (room[:len(ids)] for room in self.spaces)
        parts = [slice(at, at + PART) for at in range(0, len(ids), PART)]
        for p in parts:
            np.take(w["embed"], ids[p], axis=0, out=x[p], mode="clip")
            np.matmul(_flat(x[p]), joint, out=_flat(qkv[p]))
            q, k, v = (qkv[p][..., at:at + SIZE] for at in range(0, 3 * SIZE, SIZE))
            raw = q @ k.transpose(0, 2, 1)
            raw += far
            weights = odds(raw, bits[:len(raw)])
            weights *= PAST
            np.divide(weights, (weights @ ONES)[..., None], out=a[p])
            np.matmul(a[p], v, out=mixed[p])
            late = _flat(mixed[p]) @ w["out"]
            late += _flat(x[p])
            np.tanh(late.reshape(x[p].shape), out=z[p][..., :SIZE])

        loss, dz, moves = self._learn_tree(_flat(z), target.ravel())
        dz = dz.reshape(x.shape)
        out, all_far, all_joint = np.zeros_like(w["out"]), np.zeros_like(far), np.zeros_like(joint)
        for p in parts:
            q, k, v = (qkv[p][..., at:at + SIZE] for at in range(0, 3 * SIZE, SIZE))
            dx = 1 - z[p][..., :SIZE] ** 2
            dx *= dz[p]
            out += _cross(_flat(mixed[p]), _flat(dx))
            dm = (_flat(dx) @ w["out"].T).reshape(dx.shape)
            ds = dm @ v.transpose(0, 2, 1)
            ds -= ((dm * mixed[p]) @ ONES[:SIZE])[..., None]
            ds *= a[p]
            all_far += ds.sum(0)
            back = np.empty_like(qkv[p])
            np.matmul(ds, k, out=back[..., :SIZE])
            np.matmul(ds.transpose(0, 2, 1), q, out=back[..., SIZE:2 * SIZE])
            np.matmul(a[p].transpose(0, 2, 1), dm, out=back[..., 2 * SIZE:])
            all_joint += _cross(_flat(x[p]), _flat(back))
            np.add(dx, (_flat(back) @ joint.T).reshape(dx.shape), out=dz[p])
        all_joint[:, :SIZE] *= scale
        moves += [(name, slice(None), all_joint[:, at * SIZE:(at + 1) * SIZE]) for at, name in enumerate(("query", "key", "value"))]
        moves += [("out", slice(None), out), ("far", slice(None), np.bincount(DISTANCE.ravel(), all_far.ravel(), WINDOW).astype(np.float32))]
        order = np.argsort(_short(ids.ravel()), kind="stable")
        moves.append(("embed", *_sum_rows(ids.ravel()[order], np.take(_flat(dz), order, axis=0))))
        for name, rows, grad in moves:
            past = self.past[name][rows] + grad * grad
            self.past[name][rows] = past
            w[name][rows] -= np.float32(rate) * grad / (np.sqrt(past) + np.float32(1e-8))
        return loss

    def _learn_tree(self, z: np.ndarray, target: np.ndarray) -> tuple[float, np.ndarray, list]:
        """The mean loss, its slope for ``z`` and for the branches that lead to the ids in ``target``."""
        n, order = len(target), self._order(target)
        z, dz, loss, moves = np.take(z, order, axis=0), np.zeros((n, SIZE), np.float32), 0.0, []
        raw, bits, places = np.empty((ROWS, self.width), np.float32), np.empty((ROWS, self.width), np.int32), np.arange(ROWS)
        ones = np.full(self.width, n, np.float32)
        for level, node, branch, at in self._levels(target[order]):
            weights, here, slope, taken, moved = self.weights[level], z[at], dz[at], np.empty(len(node), np.float32), {}
            for c in range(0, len(node), ROWS):
                d = min(c + ROWS, len(node))
                runs = _weigh_branches(weights, node[c:d], here[c:d], raw)
                chance, way = odds(raw[:d - c], bits[:d - c]), (places[:d - c], branch[c:d])
                chance /= (chance @ ones)[:, None]
                taken[c:d] = chance[way]
                chance[way] -= np.float32(1 / n)
                for group, a, b in runs:
                    grad = _cross(here[c + a:c + b], chance[a:b])
                    moved[group] = moved[group] + grad if group in moved else grad
                    slope[c + a:c + b] += chance[a:b] @ weights[group, :SIZE].T
            dz[at] = slope
            loss -= float(np.log(taken * np.float32(n) + np.float32(1e-30)).sum()) / n
            if moved:
                moves.append((level, np.array(list(moved)), np.array(list(moved.values()))))
        place = np.empty_like(order)
        place[order] = np.arange(n)
        return loss, np.take(dz, place, axis=0), moves

    def train(self, ids: np.ndarray, before: np.ndarray, steps: int, rate: float = 0.1, seed: int = 7) -> float:
        """Learn from all windows of joined texts, where ``before`` is the id before each; the mean loss of the last steps.

        Every id is predicted at least once, whatever their number. There are at least ``steps`` steps, so few
        texts are gone through several times.
        """
        vars(self).pop("tree", None)
        self.past = {k: np.full_like(v, 1e-6) for k, v in self.weights.items()}
        rng, losses, count = np.random.default_rng(seed), [], -(-len(ids) // WINDOW) + 1
        size = min(max(-(-count // steps), BATCH), MOST)
        steps = max(steps, -(-count // size))
        shapes = [(SIZE, np.float32), (3 * SIZE, np.float32), (WINDOW, np.float32), (SIZE, np.float32), (SIZE + 1, np.float32), (WINDOW, np.int32)]
        self.spaces = [np.ones((size, WINDOW, width), kind) for width, kind in shapes]  # used again in every step
        start = np.empty(0, np.int64)
        for step in range(steps):
            while len(start) < size:
                # Windows side by side, cut elsewhere each time; the first and the last stay inside the texts.
                cut = np.arange(count) * WINDOW - rng.integers(0, WINDOW)
                start = np.append(start, rng.permutation(np.clip(cut, 0, len(ids) - WINDOW)))
            place, start = start[:size, None] + np.arange(WINDOW), start[size:]
            losses.append(self.learn(before[place], ids[place], rate * (1 - 0.9 * step / steps)))
        del self.past, self.spaces
        return float(np.mean(losses[-50:]))

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.weights.values()])

    def set_weights(self, values: np.ndarray) -> None:
        vars(self).pop("tree", None)
        parts = np.split(values.astype(np.float32), np.cumsum([v.size for v in self.weights.values()])[:-1])
        self.weights = {k: part.reshape(v.shape) for (k, v), part in zip(self.weights.items(), parts)}


def _short(numbers: np.ndarray) -> np.ndarray:
    """The same numbers in 16 bits if they fit, which sorts several times as fast."""
    return numbers.astype(np.uint16) if numbers.max(initial=0) < 1 << 16 else numbers


def _sum_rows(rows: np.ndarray, values: np.ndarray) -> Iterable[np.ndarray]:
    """Distinct sorted ``rows`` and the sums of their ``values``."""
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[first], np.add.reduceat(values, first, axis=0)
