"""Load and apply random forests stored as a table with one row per node (``schemas.FOREST_NODE_SCHEMA``).

Numeric values above ``threshold`` and categorical values equal to ``match_value`` go to the right child;
all other values, including null categories, go left. A payment's score is the weighted fraud fraction
of the leaf it reaches, averaged over all trees.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskflow.errors import InvalidModelError, MissingInputError
from riskflow.runtime import collect_bounded
from riskflow.schemas import (
    FEATURES,
    FOREST_NODE_SCHEMA,
    MODEL_COLUMN,
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
)

# Versions of the production forest and its planned replacement.
SERVING_VERSION = "rf_v1"
NEXT_VERSION = "rf_v2"

# Limit the forest size because it is sent to every executor, at 40 bytes per node.
MAX_NODES = 2_000_000

# Rows per traversal batch, small enough for the working arrays to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 256


@dataclass(frozen=True)
class SavedForest:
    """A validated forest stored as flat arrays with one element per node, roots first.

    Categories are encoded as their index in ``match_values``, so every split uses the same test: go to
    ``left + 1`` if ``above < value <= up_to``, otherwise to ``left``. At a leaf the test is always
    false and ``left`` points to the leaf itself, so traversal can be vectorized across all trees.
    """

    version: str
    match_values: dict[str, list[str]]
    tree_count: int
    depth: int
    feature: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    left: np.ndarray
    fraud_share: np.ndarray

    @classmethod
    def load(cls, nodes: DataFrame, version: str) -> "SavedForest":
        """Load one forest version from a node table, raising an error if it is missing or invalid."""
        version_df = nodes.filter(F.col(MODEL_COLUMN) == version).select(
            *FOREST_NODE_SCHEMA
        )
        rows = collect_bounded(version_df, MAX_NODES, f"nodes in forest {version}")
        if not rows:
            raise MissingInputError(f"there is no saved forest {version!r}")
        return cls._from_rows(version, rows)

    @classmethod
    def load_all(cls, nodes: DataFrame) -> list["SavedForest"]:
        """Load all forests from a node table, sorted by version."""
        rows_by_version: dict[str, list[Row]] = {}
        for row in collect_bounded(
            nodes.select(*FOREST_NODE_SCHEMA), MAX_NODES, "forest nodes"
        ):
            rows_by_version.setdefault(row[MODEL_COLUMN], []).append(row)
        if not rows_by_version:
            raise MissingInputError("there is no saved forest")
        return [
            cls._from_rows(version, rows_by_version[version])
            for version in sorted(rows_by_version)
        ]

    @classmethod
    def _from_rows(cls, version: str, rows: Sequence[Row]) -> "SavedForest":
        levels = _group_nodes_by_depth(version, [row.asDict() for row in rows])
        nodes = [node for level in levels for node in level]
        index_by_key = {_node_key(node): index for index, node in enumerate(nodes)}
        category_codes: dict[str, dict[str, int]] = {
            name: {} for name in CATEGORICAL_FEATURES
        }

        def encode_node(node: dict) -> tuple[int, float, float, int]:
            name = node["feature"]
            if not name:
                return 0, math.inf, math.inf, index_by_key[_node_key(node)]
            above, up_to = node["threshold"], math.inf
            if name in category_codes:
                up_to = category_codes[name].setdefault(
                    node["match_value"], len(category_codes[name])
                )
                above = up_to - 1
            return (
                FEATURES.index(name),
                above,
                up_to,
                index_by_key[_child_keys(node)[0]],
            )

        feature, above, up_to, left = map(np.array, zip(*map(encode_node, nodes)))
        fraud_shares = [
            node["fraud_weight"] / (node["legit_weight"] + node["fraud_weight"])
            for node in nodes
        ]
        return cls(
            version=version,
            match_values={
                name: list(values) for name, values in category_codes.items()
            },
            tree_count=len(levels[0]),
            depth=len(levels) - 1,
            feature=feature,
            above=above,
            up_to=up_to,
            left=left,
            fraud_share=np.array(fraud_shares),
        )

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``score``, the probability of fraud."""
        return payments.withColumn("score", self._mean_at_leaves(self.fraud_share))

    def explain(self, payments: DataFrame) -> DataFrame:
        """Add ``base_points`` and ``<feature>_points``, which sum to the payment's fraud percentage.

        Each split on the decision path changes the fraud probability, and that change is attributed to
        the split's feature.
        """
        parents = np.flatnonzero(self._is_split).repeat(2)
        children = self.left[parents] + np.arange(len(parents)) % 2
        contributions = np.zeros((len(self.left), len(FEATURES)))
        for _ in range(self.depth):
            contributions[children] = contributions[parents]
            contributions[children, self.feature[parents]] += (
                self.fraud_share[children] - self.fraud_share[parents]
            )

        base_points = F.lit(100 * float(self.fraud_share[: self.tree_count].mean()))
        contribution_cols = {
            f"{name}_points": F.col("_points")[index]
            for index, name in enumerate(FEATURES)
        }
        explained_df = payments.withColumn(
            "_points", self._mean_at_leaves(100 * contributions)
        )
        return explained_df.withColumns(
            {"base_points": base_points} | contribution_cols
        ).drop("_points")

    @property
    def _is_split(self) -> np.ndarray:
        return self.left != np.arange(len(self.left))

    def _mean_at_leaves(self, node_values: np.ndarray) -> Column:
        """Average the scalar or vector values of the leaves a payment reaches across all trees.

        Nested CASE expressions for a forest exceed Spark's codegen limits and are replanned for every
        micro-batch. Vectorized traversal of all trees over Arrow batches is several times faster.
        """
        # Capture only plain values in the UDF closure, so executors do not need this package installed.
        match_values = self.match_values
        tree_count = self.tree_count
        depth = self.depth
        feature = self.feature
        above = self.above
        up_to = self.up_to
        left = self.left

        def traverse_batch(batch: np.ndarray) -> np.ndarray:
            flat_values = batch.ravel()
            row_offsets = np.arange(0, batch.size, len(FEATURES))
            node = np.arange(tree_count)[:, np.newaxis].repeat(len(batch), axis=1)
            for _ in range(depth):
                value = flat_values[row_offsets + feature[node]]
                node = left[node] + ((value > above[node]) & (value <= up_to[node]))
            # Sum one tree at a time so floating-point rounding does not depend on the batch size.
            return sum(node_values[node]) / tree_count

        @F.arrow_udf("double" if node_values.ndim == 1 else "array<double>")
        def apply_forest(*columns: pa.Array) -> pa.Array:
            feature_matrix = np.empty((len(columns[0]), len(FEATURES)))
            for index, (name, column) in enumerate(zip(FEATURES, columns)):
                if name in match_values:
                    column = pc.index_in(
                        column, pa.array(match_values[name], column.type)
                    ).fill_null(-1)
                feature_matrix[:, index] = column.to_numpy(zero_copy_only=False)
            batches = np.split(
                feature_matrix,
                range(
                    _TRAVERSAL_BATCH_SIZE, len(feature_matrix), _TRAVERSAL_BATCH_SIZE
                ),
            )
            means = np.concatenate([traverse_batch(batch) for batch in batches])
            return pa.array(means if means.ndim == 1 else list(means))

        return apply_forest(*FEATURES)


def _node_key(node: dict) -> tuple[int, int]:
    return node["tree_no"], node["node_no"]


def _child_keys(node: dict) -> list[tuple[int, int]]:
    return [
        (node["tree_no"], node[side])
        for side in ("left_child", "right_child")
        if node["feature"]
    ]


def _is_valid_node(node: dict) -> bool:
    if None in node.values() or node["feature"] not in ("", *FEATURES):
        return False
    weights = node["legit_weight"], node["fraud_weight"]
    has_valid_threshold = node["feature"] not in NUMERIC_FEATURES or not math.isnan(
        node["threshold"]
    )
    return has_valid_threshold and min(weights) >= 0 and 0 < sum(weights) < math.inf


def _group_nodes_by_depth(version: str, nodes: list[dict]) -> list[list[dict]]:
    """Group nodes by depth, roots first, validating that each tree is connected, acyclic and has no missing nodes."""

    def build_error(reason: str) -> InvalidModelError:
        return InvalidModelError(f"saved forest {version!r} is broken: {reason}")

    for node in nodes:
        if not _is_valid_node(node):
            raise build_error(
                f"node {_node_key(node)} has an unusable feature, threshold or weight"
            )
    unvisited = {_node_key(node): node for node in nodes}
    if len(unvisited) < len(nodes):
        raise build_error("a node is listed twice")
    level_keys = sorted(
        unvisited.keys() - {child for node in nodes for child in _child_keys(node)}
    )
    if [tree for tree, _ in level_keys] != sorted({tree for tree, _ in unvisited}):
        raise build_error("a tree has no root or several")

    levels = []
    while level_keys:
        try:
            levels.append([unvisited.pop(key) for key in level_keys])
        except KeyError as error:
            raise build_error(f"node {error} is missing or has two parents") from None
        level_keys = [child for node in levels[-1] for child in _child_keys(node)]
    if unvisited:
        raise build_error(f"node {min(unvisited)} cannot be reached from its root")
    return levels
