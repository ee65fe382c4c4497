"""Exact Shapley values of tree ensembles.

A path to a leaf is a product with one factor for each feature on it: 1 or 0 for a
known feature that follows the path or doesn't, and the share of training weight that
went along for an unknown one. The mean over all orders of learning the features is
the integral over t of the product of (1 - t) * unknown + t * known. That is a
polynomial, which a few Gauss-Legendre points integrate exactly.

A row matters only by its answers to the splits. A small part of a tree has few
combinations of answers, so the integrals are taken once for each combination, and rows
look up what a part contributes to them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOREST, BOOSTED = "RandomForestClassificationModel", "GBTClassificationModel"
#: Yes-or-no answers that tell the combinations of one part of a tree apart.
MOST_ANSWERS = 9


@dataclass
class Tree:
    """Nodes in arrays, the root first: feature (-1: leaf), threshold (up to it, left),
    left and right child, weight of the training rows and value of a leaf."""
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    weight: np.ndarray
    value: np.ndarray

    def expected(self, node: int = 0) -> float:
        """Mean value of the training rows that reach a node."""
        if self.feature[node] < 0:
            return self.value[node]
        children = self.left[node], self.right[node]
        return sum(self.weight[c] * self.expected(c) for c in children) / sum(self.weight[c] for c in children)

    def features_on_path(self, node: int = 0, above: frozenset = frozenset()) -> int:
        """Most distinct features on one path."""
        if self.feature[node] < 0:
            return len(above)
        above |= {self.feature[node]}
        return max(self.features_on_path(c, above) for c in (self.left[node], self.right[node]))

    def splits_below(self, node: int) -> list[int]:
        """The node and those below it, without leaves."""
        if self.feature[node] < 0:
            return []
        return [node, *self.splits_below(self.left[node]), *self.splits_below(self.right[node])]

    def parts(self, features: int) -> dict[int, tuple[list[int], np.ndarray]]:
        """The parts that the tree falls into, by top node: the part's splits, and the
        contributions of its leaves to each feature, one row for each combination of answers.
        Bit by bit, these say whether each feature above follows the path to the part and
        whether each split goes left."""
        # n points integrate a polynomial of degree 2n - 1 exactly; one factor is divided out.
        points, weights = np.polynomial.legendre.leggauss(max(1, -(-self.features_on_path() // 2)))
        t, weights = (points + 1) / 2, weights / 2
        found = {}

        def visit(node: int, shares: dict) -> None:
            """shares: for each feature above, the share of training weight that came along."""
            splits = self.splits_below(node)
            if splits and len(shares) + len(splits) > MOST_ANSWERS:
                j, left, right = self.feature[node], self.left[node], self.right[node]
                for child in (left, right):
                    visit(child, shares | {j: shares.get(j, 1.0) * self.weight[child] / (self.weight[left] + self.weight[right])})
            else:
                found[node] = splits, self._contributions(node, shares, splits, features, t, weights)

        visit(0, {})
        return found

    def _contributions(self, top: int, shares: dict, splits: list[int], features: int, t: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Combinations of answers x features: what the leaves below a node contribute."""
        bits = len(shares) + len(splits)
        answers = (np.arange(1 << bits) >> np.arange(bits)[:, None] & 1).astype(bool)
        goes_left = dict(zip(splits, answers[len(shares):], strict=True))
        out = np.zeros((1 << bits, features))

        def walk(node: int, product: np.ndarray, above: dict) -> np.ndarray:
            """The node's leaves, each its value times its product of factors, summed up by
            combination and point. above: known, unknown and factor of each feature so far."""
            j = self.feature[node]
            if j < 0:
                return self.value[node] * product
            left, right = self.left[node], self.right[node]
            before = above.get(j, (np.ones(len(out)), 1.0, np.ones((1, 1))))
            total = 0
            for child, follows in ((left, goes_left[node]), (right, ~goes_left[node])):
                known = before[0] * follows
                unknown = before[1] * self.weight[child] / (self.weight[left] + self.weight[right])
                factor = unknown * (1 - t) + known[:, None] * t
                below = walk(child, product / before[2] * factor, above | {j: (known, unknown, factor)})
                out[:, j] += (known - unknown) * ((below / factor) @ weights)
                if j in above:
                    # The feature's earlier split doesn't count for leaves behind this one.
                    out[:, j] -= (before[0] - before[1]) * ((below / before[2]) @ weights)
                total = total + below
            return total

        above = {j: (known, unknown, unknown * (1 - t) + known[:, None] * t)
                 for (j, unknown), known in zip(shares.items(), answers[:len(shares)].astype(float))}
        product = np.ones((len(out), len(t)))
        for _, _, factor in above.values():
            product = product * factor
        below = walk(top, product, above)
        for j, (known, unknown, factor) in above.items():
            out[:, j] += (known - unknown) * ((below / factor) @ weights)
        return out

    def add_contributions(self, x: np.ndarray, out: np.ndarray, block: int = 4096) -> None:
        """Add each feature's contribution for the rows of x to out, of the same shape."""
        parts = self.parts(x.shape[1])

        def walk(node: int, columns: np.ndarray, follows: dict, to: np.ndarray) -> None:
            """follows: for each feature above, which rows follow the path."""
            if node in parts:
                splits, contributions = parts[node]
                combination = np.zeros(len(to), np.int16)
                answers = [*follows.values(), *(columns[self.feature[s]] <= self.threshold[s] for s in splits)]
                for bit, answer in enumerate(answers):
                    combination |= answer.astype(np.int16) << bit
                to += contributions.take(combination, axis=0)
                return
            j = self.feature[node]
            goes_left = columns[j] <= self.threshold[node]
            for child, side in ((self.left[node], goes_left), (self.right[node], ~goes_left)):
                walk(child, columns, follows | {j: follows[j] & side if j in follows else side}, to)

        for at in range(0, len(x), block):
            walk(0, np.ascontiguousarray(x[at:at + block].T), {}, out[at:at + block])


def read_trees(spark: SparkSession, path: str, kind: str) -> list[Tree]:
    """The trees of a saved forest or boosted ensemble. Their values are scaled so that the
    sum over all trees is the churn probability (forest) or its log-odds (boosted)."""
    scale = {r[0]: r[1] for r in spark.read.parquet(f"{path}/treesMetadata").select("_1", "_3").collect()}
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toPandas()
    trees = []
    for number, tree in nodes.groupby("treeID"):
        tree = tree.sort_values("id")
        stats = np.stack(tree["impurityStats"].to_numpy())
        # A forest keeps the training weight of each class, a boosted tree weight, sum and sum of squares.
        if kind == FOREST:
            weight, value = stats.sum(1), stats[:, 1] / stats.sum(1) / len(scale)
        else:
            weight, value = stats[:, 0], 2 * scale[number] * tree["prediction"].to_numpy()
        feature = np.array([s["featureIndex"] for s in tree["split"]])
        threshold = np.array([s["leftCategoriesOrThreshold"][0] if s["featureIndex"] >= 0 else 0.0 for s in tree["split"]])
        trees.append(Tree(feature, threshold, tree["leftChild"].to_numpy(), tree["rightChild"].to_numpy(), weight, value))
    return trees


def with_contributions(df: DataFrame, trees: list[Tree], features: int, rows: int = 100_000) -> DataFrame:
    """Add `contributions`, an array of one number for each feature, to rows with the array
    `features`. Added to the trees' expected values, they give the ensemble's raw score.

    A task takes about as many rows at once as `rows` says, since each time it splits all
    trees into parts again; kept, the parts of a large forest would fill its memory."""
    import pandas as pd

    shipped = df.sparkSession.sparkContext.broadcast(trees)  # its size is the model's
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), "contributions array<double>"])

    def explain(batches):
        x = np.concatenate([np.stack(batch["features"].to_numpy()) for batch in batches])
        out = np.zeros((len(x), features))
        for tree in shipped.value:
            tree.add_contributions(x, out)
        at = 0
        for batch in batches:
            yield batch.assign(contributions=pd.Series(list(out[at:at + len(batch)]), index=batch.index))
            at += len(batch)

    def run(batches):
        held = []
        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= rows:
                yield from explain(held)
                held = []
        if held:
            yield from explain(held)

    return df.mapInPandas(run, schema)
