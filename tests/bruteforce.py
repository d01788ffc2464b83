"""A plain recursive ID3 over in-memory rows, used to check the Spark trainer."""

from __future__ import annotations

import math
from collections import Counter


def _entropy(counts: Counter, total: float) -> float:
    return sum(-(n / total) * math.log2(n / total) for n in counts.values() if n)


def gain(rows, attr_index: int, label_index: int, criterion: str) -> float:
    total = sum(w for *_, w in rows)
    labels = Counter()
    cells = Counter()
    per_value = Counter()
    for r in rows:
        w = r[-1]
        labels[r[label_index]] += w
        cells[(r[attr_index], r[label_index])] += w
        per_value[r[attr_index]] += w
    h = _entropy(labels, total)
    split = 0.0
    for a, n_a in per_value.items():
        denom = total if criterion == "joint" else n_a
        inner = sum(-(n / denom) * math.log2(n / denom) for (v, _), n in cells.items() if v == a)
        split += n_a / total * inner
    return h - split


def id3(rows, attributes, domains, threshold, criterion="joint", label_index=None):
    """Node table rows (node_id, parent_id, depth, edge_attribute, edge_value,
    split_attribute, gain, prediction, n_rows) for weighted rows (values..., label, weight)."""
    label_index = len(attributes) if label_index is None else label_index
    out = []

    def grow(node_rows, node_id, parent, depth, edge_attr, edge_val, unused):
        total = sum(r[-1] for r in node_rows)
        labels = Counter()
        for r in node_rows:
            labels[r[label_index]] += r[-1]
        labels = Counter({k: v for k, v in labels.items() if v})
        if total < threshold or not unused or len(labels) <= 1:
            if total == 0:
                pred = "unknown"
            else:
                pred = sorted(labels.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
            out.append((node_id, parent, depth, edge_attr, edge_val, None, None, pred, total))
            return
        scored = [(gain(node_rows, attributes.index(a), label_index, criterion), a) for a in unused]
        best_gain, best = max(
            scored, key=lambda ga: (round(ga[0], 12), -attributes.index(ga[1]))
        )
        out.append((node_id, parent, depth, edge_attr, edge_val, best, best_gain, None, total))
        idx = attributes.index(best)
        values = domains[best]
        width = max(2, len(str(len(values) - 1)))
        for ordinal, v in enumerate(values):
            child = [r for r in node_rows if r[idx] == v]
            grow(child, f"{node_id}.{ordinal:0{width}d}", node_id, depth + 1, best, v,
                 [a for a in unused if a != best])

    grow(list(rows), "r", None, 0, None, None, list(attributes))
    return out
