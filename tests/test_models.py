"""Model jobs: exact TreeSHAP, split rules and the training rules."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from churnkit.operators.evaluate import auc
from churnkit.operators.prepare import stratified_split


def random_tree(rng, n_features, depth):
    nodes, stack, next_id = {}, [(0, 0, 100.0)], 1
    while stack:
        nid, d, cover = stack.pop()
        if d == depth or rng.random() < 0.2:
            nodes[nid] = {"value": float(rng.normal()), "cover": cover, "left": -1, "right": -1,
                          "feature": -1, "threshold": None}
            continue
        share = rng.uniform(0.1, 0.9)
        left, right = next_id, next_id + 1
        next_id += 2
        nodes[nid] = {"value": 0.0, "cover": cover, "left": left, "right": right,
                      "feature": int(rng.integers(n_features)), "threshold": float(rng.uniform(-1, 1))}
        stack += [(left, d + 1, cover * share), (right, d + 1, cover * (1 - share))]
    return nodes


def expectation(nodes, x, present, nid=0):
    """Path-dependent expected output given the features in ``present``."""
    n = nodes[nid]
    if n["left"] < 0:
        return n["value"]
    if n["feature"] in present:
        child = n["left"] if x[n["feature"]] <= n["threshold"] else n["right"]
        return expectation(nodes, x, present, child)
    return sum(nodes[c]["cover"] / n["cover"] * expectation(nodes, x, present, c) for c in (n["left"], n["right"]))


def brute_force(trees, x, n_features):
    phi = np.zeros(n_features)
    everyone = list(range(n_features))
    for j in everyone:
        others = [i for i in everyone if i != j]
        for size in range(len(others) + 1):
            w = factorial(size) * factorial(n_features - size - 1) / factorial(n_features)
            for s in combinations(others, size):
                for nodes in trees:
                    phi[j] += w * (expectation(nodes, x, set(s) | {j}) - expectation(nodes, x, set(s)))
    return phi


def test_split_counts_and_determinism(spark):
    # Made-up labelled customers: two accounts, uneven classes, one tiny account.
    rows = [("a", f"c{i}", int(i % 3 == 0)) for i in range(103)] + [("b", f"d{i}", i % 2) for i in range(7)]
    df = spark.createDataFrame(rows, "account_email string, customer_id string, label int")
    first = stratified_split(df, 42).collect()
    again = stratified_split(df.repartition(5), 42).collect()
    assert sorted(first) == sorted(again)
    for acct in ("a", "b"):
        mine = [r for r in first if r.account_email == acct]
        n = len(mine)
        tests = [r for r in mine if r.split == "test"]
        assert len(tests) == -(-n // 5)
        for y in (0, 1):
            n_y = sum(1 for r in mine if r.label == y)
            t_y = sum(1 for r in tests if r.label == y)
            assert abs(t_y - 0.2 * n_y) < 1
