"""Load saved boosted-tree models and score rows with them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, size

from riskloom.functions.risk import logistic
from riskloom.functions.vectors import feature_vector
from riskloom.operators.batches import to_transposed_matrix
from riskloom.operators.fingerprints import digest
from riskloom.schema import PROBABILITY

# About 160 MB. The largest model in the search space, 1,000 full trees of depth 10, has half as many nodes.
MAX_NODES = 4_000_000

# Gathering one value per row costs about as much as this many vectorized column comparisons.
COLUMNS_PER_PICK = 16

# Maximum path length for the leaf lookup table, and maximum number of split results cached at one bit per row.
MAX_PATH_BITS = 16
KEPT_SPLITS = 2_048

LEAF = -1
NODE = np.dtype(
    [
        ("feature", "i4"),
        ("split", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
        ("cover", "f8"),
    ],
    align=True,
)

SplitEvaluator = Callable[[int, float], np.ndarray]


@dataclass(frozen=True)
class TreeEnsemble:
    """A model, broadcast once, as one array of ``NODE`` per tree. ``features`` are the columns that it splits on.

    Scoring runs on Arrow batches because a SQL expression for a few hundred trees is too large for Spark to compile.
    """

    features: tuple[str, ...]
    trees: Broadcast

    @classmethod
    def load(cls, trees_df: DataFrame) -> TreeEnsemble:
        """Load one model from ``riskloom.schema.TREE_SCHEMA`` rows, after checking it is small enough to broadcast."""
        num_nodes = trees_df.agg(F.sum(size("tree_nodes"))).first()[0] or 0
        if num_nodes > MAX_NODES:
            raise ValueError(
                f"A model of {num_nodes} nodes is too large to broadcast; the limit is {MAX_NODES}"
            )
        sort_keys = [
            (name, "ascending")
            for name in ("tree_no", "tree_id")
            if name in trees_df.columns
        ]
        node_lists = (
            trees_df.toArrow().sort_by(sort_keys)["tree_nodes"].combine_chunks()
        )
        flat_nodes = node_lists.flatten()
        features = sorted(
            pc.unique(flat_nodes.field("feature_name").drop_null()).to_pylist()
        )
        nodes = np.zeros(len(flat_nodes), NODE)
        nodes["feature"] = pc.index_in(
            flat_nodes.field("feature_name"), pa.array(features, pa.string())
        ).fill_null(LEAF)
        for name, source in zip(
            NODE.names[1:],
            ("split_value", "left_node", "right_node", "leaf_value", "node_cover"),
        ):
            nodes[name] = flat_nodes.field(source).fill_null(0)
        trees = np.split(nodes, node_lists.value_lengths().to_numpy().cumsum())[:-1]
        return cls(tuple(features), trees_df.sparkSession.sparkContext.broadcast(trees))

    def digest(self) -> str:
        """Return a digest of the model's splits and leaves."""
        return digest(
            self.features, *(digest(tree.tolist()) for tree in self.trees.value)
        )

    def inputs(self) -> Column:
        """Return the model's preprocessed input features as an array column."""
        return feature_vector(self.features)

    def margin(self, zeroed_features: Collection[str] = ()) -> Column:
        """Sum the leaf values for each row of preprocessed features, treating ``zeroed_features`` as 0."""
        trees = self.trees
        zeroed_indices = [
            i for i, name in enumerate(self.features) if name in zeroed_features
        ]

        @arrow_udf("double")
        def margin(vectors: pa.Array) -> pa.Array:
            columns = to_transposed_matrix(vectors)
            columns[zeroed_indices] = 0
            return pa.array(
                sum(iter_leaf_values(trees.value, columns), np.zeros(len(vectors)))
            )

        return margin(self.inputs())

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``margin`` and ``fraud_probability`` to a DataFrame of preprocessed features."""
        return features_df.withColumn("margin", self.margin()).withColumn(
            PROBABILITY, logistic(col("margin"))
        )


def tree_depth() -> Column:
    """Compute the maximum number of splits on a path through ``tree_nodes`` by breadth-first traversal."""
    children_sql = "flatten(transform(level.splits, i -> array(tree_nodes[i].left_node, tree_nodes[i].right_node)))"
    is_split_sql = "i -> tree_nodes[i].feature_name IS NOT NULL"
    return expr(f"""aggregate(
        tree_nodes,
        struct(0 AS depth, filter(array(0), {is_split_sql}) AS splits),
        (level, unused) -> struct(
            level.depth + int(size(level.splits) > 0) AS depth, filter({children_sql}, {is_split_sql}) AS splits
        )
    ).depth""")


def iter_staged_margins(
    trees: Sequence[np.ndarray], columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cumulative margins of a batch of rows after each tree."""
    return accumulate(iter_leaf_values(trees, columns))


def iter_leaf_values(
    trees: Sequence[np.ndarray], columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``predict_leaf_values`` for each tree, reusing cached results for splits shared between trees."""
    evaluate_split = make_split_evaluator(columns)
    return (predict_leaf_values(tree, columns, evaluate_split) for tree in trees)


def make_split_evaluator(columns: np.ndarray) -> SplitEvaluator:
    """Build a cached function that returns a packed bitmask of the rows where a feature is below a threshold.

    NaN compares false, so it takes the right branch.
    """
    return lru_cache(KEPT_SPLITS)(
        lambda feature, threshold: np.packbits(columns[feature] < threshold)
    )


def predict_leaf_values(
    tree: np.ndarray, columns: np.ndarray, evaluate_split: SplitEvaluator | None = None
) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    path_codes, leaf_lookup = encode_leaf_paths(
        tree, columns, evaluate_split or make_split_evaluator(columns)
    )
    return tree["value"].take(leaf_lookup).take(path_codes, mode="wrap")


def encode_leaf_paths(
    tree: np.ndarray, columns: np.ndarray, evaluate_split: SplitEvaluator
) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer path code for each row and a lookup table from path code to leaf node index.

    Vectorized column comparisons are much faster than per-row gathers, so small trees evaluate every split on all
    rows and encode the branch taken at each level as one bit. Large trees fall back to per-row traversal.
    """
    if len(tree) // 2 <= COLUMNS_PER_PICK * len(tree).bit_length():
        nodes, num_rows = tree.tolist(), columns.shape[1]
        level = [(0, 0, np.full((num_rows + 7) // 8, 255, np.uint8))]
        leaf_by_path = {}
        path_codes = np.zeros(num_rows, np.uint8)
        for bit in (1 << depth for depth in range(MAX_PATH_BITS + 1)):
            next_level, level_right_mask = [], np.uint8(0)
            for node_index, path, node_mask in level:
                feature, threshold, left, right, _, _ = nodes[node_index]
                if feature == LEAF:
                    leaf_by_path[path] = node_index
                else:
                    left_mask = node_mask & evaluate_split(feature, threshold)
                    right_mask = node_mask ^ left_mask
                    level_right_mask |= right_mask
                    next_level += [
                        (left, path, left_mask),
                        (right, path | bit, right_mask),
                    ]
            if not next_level:
                leaf_lookup = np.zeros(bit, np.intp)
                leaf_lookup[list(leaf_by_path)] = list(leaf_by_path.values())
                return path_codes.astype(np.intp), leaf_lookup
            level = next_level
            path_codes = path_codes | np.unpackbits(
                level_right_mask, count=num_rows
            ) * np.min_scalar_type(bit).type(bit)
    return _traverse_tree(tree, columns), np.arange(len(tree))


def _traverse_tree(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    features = tree["feature"].copy()
    thresholds = tree["split"].copy()
    children = np.append(tree["right"], tree["left"])
    rows = np.arange(columns.shape[1])
    node_by_row = np.zeros(columns.shape[1], np.intp)
    while len(rows := rows[features[node_by_row[rows]] != LEAF]):
        nodes = node_by_row[rows]
        node_by_row[rows] = children[
            nodes + len(tree) * (columns[features[nodes], rows] < thresholds[nodes])
        ]
    return node_by_row
