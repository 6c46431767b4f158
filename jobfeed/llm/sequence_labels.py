"""A linear-chain conditional random field with two labels, for sequences of sets of features."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from dataclasses import dataclass, field

#: A sequence as the features of each of its items.
Sequence = list[list[str]]


@dataclass
class ChainModel:
    """Weights of features for label 1 over label 0, and of each label after each other."""

    features: dict[str, float] = field(default_factory=dict)
    steps: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, items: Sequence) -> list[float]:
        weights = self.features
        return [sum(weights.get(f, 0.0) for f in item) for item in items]

    def decode(self, scores: list[float]) -> list[bool]:
        """The most likely labels of the whole sequence (the Viterbi path), from the scores of its items."""
        best, back = (0.0, 0.0), []
        for n, score in enumerate(scores):
            into = [[best[a] + (self.steps[a][b] if n else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append((into[0][1] > into[0][0], into[1][1] > into[1][0]))
            best = (max(into[0]), max(into[1]) + score)
        labels, label = [], best[1] > best[0]
        for came in reversed(back):
            labels.append(bool(label))
            label = came[label]
        return labels[::-1]

    def expected(self, items: Sequence) -> tuple[list[float], list[list[float]]]:
        """The probability of label 1 for each item, and how often each label is expected after each other."""
        ups = [math.exp(max(-30.0, min(30.0, s))) for s in self.scores(items)]
        move = [[math.exp(x) for x in row] for row in self.steps]
        ahead = []
        for n, up in enumerate(ups):
            a, b = (1.0, 1.0) if not n else (ahead[-1][0] * move[0][k] + ahead[-1][1] * move[1][k] for k in (0, 1))
            total = a + b * up
            ahead.append((a / total, b * up / total))
        behind, chances, pairs = (1.0, 1.0), [], [[0.0, 0.0], [0.0, 0.0]]
        for n in range(len(ups) - 1, -1, -1):
            here = (ahead[n][0] * behind[0], ahead[n][1] * behind[1])
            chances.append(here[1] / (here[0] + here[1]))
            if n:
                out = (behind[0], behind[1] * ups[n])
                joint = [[ahead[n - 1][a] * move[a][b] * out[b] for b in (0, 1)] for a in (0, 1)]
                total = sum(map(sum, joint))
                for a in (0, 1):
                    for b in (0, 1):
                        pairs[a][b] += joint[a][b] / total
                behind = tuple(move[a][0] * out[0] + move[a][1] * out[1] for a in (0, 1))
                behind = (behind[0] / sum(behind), behind[1] / sum(behind))
        return chances[::-1], pairs


def fit_chain(examples: list[tuple[Sequence, list[bool]]], passes: int = 12, rate: float = 0.5, decay: float = 1e-4) -> ChainModel:
    """Fit a model to labelled sequences by the gradient of their likelihood, one sequence at a time."""
    model, order = ChainModel(defaultdict(float)), random.Random(0)
    seen: dict = defaultdict(lambda: 1.0)
    examples = [e for e in examples if e[0]]
    for _ in range(passes):
        order.shuffle(examples)
        for items, labels in examples:
            chances, pairs = model.expected(items)
            for item, label, chance in zip(items, labels, chances):
                gap = label - chance
                for f in item:
                    seen[f] += gap * gap
                    model.features[f] += rate * (gap / math.sqrt(seen[f]) - decay * model.features[f])
            for a, b in zip(labels, labels[1:]):
                pairs[a][b] -= 1
            for a in (0, 1):
                for b in (0, 1):
                    seen[a, b] += pairs[a][b] ** 2
                    model.steps[a][b] -= rate * pairs[a][b] / math.sqrt(seen[a, b])
    return ChainModel(dict(model.features), model.steps)
