"""Contributions against a brute force over all sets of known features."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from churnlens.operators import shapley
from churnlens.plans import explain
from churnlens.sources import store


def value(tree, x, known, node=0):
    """Expected value of a tree when only the features in `known` are known."""
    j = tree.feature[node]
    if j < 0:
        return tree.value[node]
    left, right = tree.left[node], tree.right[node]
    if j in known:
        return value(tree, x, known, left if x[j] <= tree.threshold[node] else right)
    a, b = tree.weight[left], tree.weight[right]
    return (a * value(tree, x, known, left) + b * value(tree, x, known, right)) / (a + b)


def brute_force(tree, x):
    n = len(x)
    out = np.zeros(n)
    for j in range(n):
        others = [i for i in range(n) if i != j]
        for size in range(n):
            share = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
            for known in itertools.combinations(others, size):
                out[j] += share * (value(tree, x, {*known, j}) - value(tree, x, set(known)))
    return out


CLASSIFIERS = {
    "forest": lambda: RandomForestClassifier(numTrees=4, maxDepth=6, weightCol="weight", seed=1),
    "boosted": lambda: GBTClassifier(maxIter=4, maxDepth=4, seed=1),
    "linear": lambda: LogisticRegression(weightCol="weight", regParam=0.01),
}


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_contributions_are_shapley_values(spark, tmp_path, kind):
    # Made-up rows whose label depends on two of five features together; one feature is constant.
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 5)).round(1)
    x[:, 3] = 7.0
    y = (x[:, 0] * x[:, 1] + 0.5 * x[:, 4] + rng.normal(size=400) / 3 > 0).astype(float)
    names = list("edcba")
    df = spark.createDataFrame([(i, *map(float, v), float(t), 1.0 + 2 * float(t)) for i, (v, t) in enumerate(zip(x, y))],
                               ["id", *names, "label", "weight"])
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), CLASSIFIERS[kind]()]).fit(df)
    path = str(tmp_path / "model")
    model.write().save(path)
    rows = explain.explained(spark, path, model.stages[0].transform(df), df.select("id", *names)).collect()
    assert len(rows) == 400 and len({r.base_value for r in rows}) == 1
    for r in rows:
        size = [abs(c.contribution) for c in r.contributions]
        assert size == sorted(size, reverse=True) and sorted(c.feature for c in r.contributions) == sorted(names)
        assert r.base_value + sum(c.contribution for c in r.contributions) == pytest.approx(r.raw_score, abs=1e-9)
        p = r.churn_probability
        assert r.raw_score == pytest.approx(p if kind == "forest" else math.log(p / (1 - p)), abs=1e-6)
        assert dict(r.contributions)["b"] == pytest.approx(0, abs=1e-12)
    if kind == "linear":
        return
    stage = store.children(spark, f"{path}/stages", "1_")[0]
    trees = shapley.read_trees(spark, f"{path}/stages/{stage}", type(model.stages[-1]).__name__)
    for r in rows[:12]:
        expected = sum(brute_force(tree, x[r.id]) for tree in trees)
        found = dict(r.contributions)
        assert [found[n] for n in names] == pytest.approx(list(expected), abs=1e-9)


def grown(rng, depth, features):
    """A made-up full tree of the given depth with random splits."""
    nodes = []

    def add(level, weight):
        at = len(nodes)
        nodes.append([-1, 0.0, -1, -1, weight, rng.normal()])
        if level < depth:
            share = rng.uniform(0.2, 0.8)
            nodes[at][:4] = rng.integers(features), rng.normal(), add(level + 1, weight * share), add(level + 1, weight * (1 - share))
        return at

    add(0, 1000.0)
    return shapley.Tree(*map(np.array, zip(*nodes)))


def test_integrals_of_a_tree_do_not_grow_with_its_rows(monkeypatch):
    rng = np.random.default_rng(3)
    tree, taken = grown(rng, 8, 6), []
    contributions = shapley.Tree._contributions
    monkeypatch.setattr(shapley.Tree, "_contributions", lambda *a: taken.append(1) or contributions(*a))
    x = rng.normal(size=(20_000, 6))
    few, many = np.zeros((5, 6)), np.zeros(x.shape)
    tree.add_contributions(x[:5], few)
    once = len(taken)
    tree.add_contributions(x, many)
    assert len(taken) == 2 * once and 1 < once < 2 ** 8
    assert many[:5] == pytest.approx(few)
    assert few == pytest.approx(np.array([brute_force(tree, row) for row in x[:5]]), abs=1e-9)
