"""Isolation forest (Liu, Ting and Zhou, 2008) as grouped-map building blocks.

A tree is grown from ψ rows by random axis-parallel cuts until a row is
isolated or the height limit ceil(log2 ψ) is reached; anomalies need fewer
cuts. Trees are stored as flat node arrays so that they can be collected,
broadcast and evaluated for a whole Arrow batch at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

EULER = 0.5772156649015329
NODE_COLUMNS = ["tree", "node", "feature", "threshold", "left", "right", "size"]


def average_path(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, height_limit: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, size); leaves have feature −1."""
    nodes: list[list] = []
    stack = [(np.arange(x.shape[0]), 0, None)]
    while stack:
        rows, depth, parent = stack.pop()
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, len(rows)])
        if parent is not None:
            pid, side = parent
            nodes[pid][3 if side == 0 else 4] = me
        if depth >= height_limit or len(rows) <= 1:
            continue
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        live = np.nonzero(hi > lo)[0]
        if live.size == 0:
            continue
        f = int(rng.choice(live))
        cut = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < cut
        nodes[me][1], nodes[me][2] = f, cut
        stack.append((rows[~go_left], depth + 1, (me, 1)))
        stack.append((rows[go_left], depth + 1, (me, 0)))
    return [tuple(n) for n in nodes]


def build_trees(sample: pd.DataFrame, features: list[str], psi: int, seed: int) -> pd.DataFrame:
    """Grow the trees of one group (the rows of sample share a tree id)."""
    tree = int(sample["tree"].iloc[0])
    x = sample[features].to_numpy(dtype=float)
    rng = np.random.default_rng([seed, tree])
    limit = int(math.ceil(math.log2(max(psi, 2))))
    nodes = grow_tree(x, rng, limit)
    out = pd.DataFrame(nodes, columns=NODE_COLUMNS[1:])
    out.insert(0, "tree", tree)
    return out


class Forest:
    """Flat arrays of all trees, for vectorised path lengths."""

    def __init__(self, nodes: pd.DataFrame, psi: int):
        self.psi = psi
        self.trees = []
        for _, t in nodes.sort_values(["tree", "node"]).groupby("tree"):
            self.trees.append((t["feature"].to_numpy(int), t["threshold"].to_numpy(float),
                               t["left"].to_numpy(int), t["right"].to_numpy(int), t["size"].to_numpy(float)))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """s(x) = 2^(−E[h(x)] / c(ψ)), in (0, 1]; higher means more anomalous."""
        total = np.zeros(x.shape[0])
        rows = np.arange(x.shape[0])
        for feature, threshold, left, right, size in self.trees:
            node = np.zeros(x.shape[0], dtype=int)
            depth = np.zeros(x.shape[0])
            active = feature[node] >= 0
            while active.any():
                f = feature[node[active]]
                go_left = x[rows[active], f] < threshold[node[active]]
                node[active] = np.where(go_left, left[node[active]], right[node[active]])
                depth[active] += 1
                active = feature[node] >= 0
            total += depth + average_path(size[node])
        mean = total / max(len(self.trees), 1)
        return np.power(2.0, -mean / max(float(average_path([self.psi])[0]), 1e-12))
