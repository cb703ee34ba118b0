"""Brute-force reference implementations of the operators."""

from itertools import combinations
from math import comb

import numpy as np


def average_precision(labels, scores):
    """Return the mean precision, using the score of each positive example as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def roc_auc(labels, scores):
    """Return the fraction of positive/negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def ks_statistic(left, right):
    """Return the maximum absolute difference between two empirical CDFs."""
    values = np.union1d(left, right)
    cdfs = [
        np.searchsorted(np.sort(sample), values, "right") / len(sample)
        for sample in (left, right)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def neighbours(ids, points, k):
    """Map each id to the (distance, id) pairs of its ``k`` nearest neighbours, excluding itself."""
    points = np.nan_to_num(points)
    neighbours_by_id = {}
    for query_id, point in zip(ids.tolist(), points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [
            index
            for index in np.lexsort((ids, distances))[: k + 1]
            if ids[index] != query_id
        ][:k]
        neighbours_by_id[query_id] = [
            (distances[index], ids[index].item()) for index in nearest
        ]
    return neighbours_by_id


def expected_value(nodes, row, known_features, node_index=0):
    """Return a tree's expected prediction given only the ``known_features`` of a row."""
    node = nodes[node_index]
    name = node["feature_name"]
    children = (node["left_node"], node["right_node"])
    if name is None:
        return node["leaf_value"]
    if name in known_features:
        return expected_value(
            nodes,
            row,
            known_features,
            children[0 if row[name] < node["split_value"] else 1],
        )
    weighted_sum = sum(
        nodes[child]["node_cover"] * expected_value(nodes, row, known_features, child)
        for child in children
    )
    return weighted_sum / node["node_cover"]


def shapley_values(trees, row):
    """Compute exact Shapley values by enumerating every feature subset of each tree."""
    values = dict.fromkeys(row, 0.0)
    for nodes in trees:
        features = sorted({node["feature_name"] for node in nodes} - {None})
        subsets = (
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        )
        payoffs = {subset: expected_value(nodes, row, subset) for subset in subsets}
        for subset in payoffs:
            for name in set(features) - subset:
                values[name] += (
                    (payoffs[subset | {name}] - payoffs[subset])
                    / len(features)
                    / comb(len(features) - 1, len(subset))
                )
    return values
