"""A fitted model with its preprocessor, and its serialization to and from a row of the model table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from morrowcast.columns import LAST_RETURN_COL, TREE_MODELS
from morrowcast.learners.ensembles import fit_boosted, fit_forest
from morrowcast.learners.kernel import KernelMachine, fit_svm
from morrowcast.learners.linear import Estimator, LinearModel, fit_logistic
from morrowcast.learners.network import Layers, Network, fit_network
from morrowcast.learners.preparation import Preprocessor
from morrowcast.learners.sample import Sample
from morrowcast.learners.trees import Ensemble, Trees

# A learner fits one estimator per hyperparameter setting in a single call, so it can share work between them.
Learner = Callable[[Sample, Sequence[Mapping], int], Sequence[Estimator]]
LEARNERS: Mapping[str, Learner] = {
    "logistic": fit_logistic,
    "svm": fit_svm,
    "forest": fit_forest,
    "network": fit_network,
    "boosted": fit_boosted,
}

_LARGEST_COVER = 2**31 - 1


@dataclass(frozen=True)
class BaselineEstimator(Estimator):
    """A stored baseline that predicts whether its single input is positive, or a constant if it has no inputs."""

    intercept: float

    def margin(self, z: np.ndarray) -> np.ndarray:
        return (
            (z[:, 0] > 0).astype(float)
            if z.shape[1]
            else np.full(len(z), self.intercept)
        )

    def link(self, margin: np.ndarray) -> np.ndarray:
        return margin


@dataclass(frozen=True)
class Model:
    """An estimator together with the preprocessor for its inputs."""

    candidate: str
    preparation: Preprocessor
    estimator: Estimator

    def proba(self, x: np.ndarray) -> np.ndarray:
        """Return P(up) for rows of raw features."""
        return self.estimator.proba(self.preparation.apply(x))

    def ranking(self, x: np.ndarray) -> np.ndarray:
        """Return ranking scores. Margins do not saturate as probabilities do, and rounding preserves true ties."""
        return self.estimator.margin(self.preparation.apply(x)).round(10)

    def input_names(self, features: Sequence[str]) -> np.ndarray:
        return np.array(features, object)[self.preparation.kept]

    def record(self, features: Sequence[str]) -> dict:
        """Serialize the model to one row: ``candidate``, ``intercept``, ``inputs``, ``nodes`` and ``layers``."""
        estimator = self.estimator
        inputs = self.preparation.described(features)
        weights = (
            estimator.weights
            if isinstance(estimator, LinearModel)
            else np.full(len(self.preparation.kept), np.nan)
        )
        has_trees = isinstance(estimator, Ensemble) and len(estimator.trees.roots)
        return {
            "candidate": self.candidate,
            "intercept": float(getattr(estimator, "intercept", 0.0)),
            "inputs": _to_struct_list({**inputs, "weight": weights}),
            "nodes": (
                _to_struct_list(_serialize_trees(estimator.trees, inputs["feature"]))
                if has_trees
                else []
            ),
            "layers": [
                {"weights": np.ravel(w).tolist(), "bias": list(bias)}
                for w, bias in _serialize_layers(estimator)
            ],
        }


def _to_struct_list(columns: Mapping[str, np.ndarray | pa.Array]) -> pa.ListArray:
    arrays = [
        pa.array(values, from_pandas=True) if isinstance(values, np.ndarray) else values
        for values in columns.values()
    ]
    return pa.ListArray.from_arrays(
        [0, len(arrays[0])], pa.StructArray.from_arrays(arrays, list(columns))
    )


def _serialize_layers(estimator: Estimator) -> Layers:
    """Return the layers to store. A kernel machine has three: landmarks with gamma, their weights, and calibration."""
    if isinstance(estimator, KernelMachine):
        return [
            (estimator.landmarks.T, np.full(len(estimator.landmarks), estimator.gamma)),
            (estimator.weights[:, None], np.array([estimator.intercept])),
            (np.array([[estimator.slope]]), np.array([estimator.offset])),
        ]
    return estimator.layers if isinstance(estimator, Network) else []


def _serialize_trees(
    trees: Trees, input_names: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Flatten the trees to one row per node, numbered from 0 within each tree."""
    levels, tree_no = [], np.arange(len(trees.roots))
    for nodes, is_split in trees.levels():
        levels.append((nodes, is_split, tree_no))
        tree_no = np.repeat(tree_no[is_split], 2)
    nodes, is_split, tree_no = map(np.concatenate, zip(*levels))
    sort_order = np.argsort(tree_no, kind="stable")
    nodes, is_split, tree_no = (
        nodes[sort_order],
        is_split[sort_order],
        tree_no[sort_order],
    )
    node_no = np.zeros(len(trees.value), int)
    node_no[nodes] = np.arange(len(nodes)) - np.searchsorted(tree_no, tree_no)
    # Only relative cover matters, so covers from a very large panel are scaled down to fit the column's range.
    cover_scale = max(np.ceil(trees.cover.max() / _LARGEST_COVER), 1)

    def mask_leaves(
        values: np.ndarray, data_type: pa.DataType | None = None
    ) -> pa.Array:
        return pa.array(values, data_type, mask=~is_split)

    return {
        "tree_no": tree_no,
        "node_no": node_no[nodes],
        "feature": mask_leaves(input_names[trees.feature[nodes]], pa.string()),
        "threshold": mask_leaves(trees.threshold[nodes]),
        "left_no": mask_leaves(node_no[trees.children[nodes, 0]]),
        "right_no": mask_leaves(node_no[trees.children[nodes, 1]]),
        "cover": np.ceil(trees.cover[nodes] / cover_scale).astype(int),
        "gain": mask_leaves(trees.gain[nodes]),
        "leaf_value": pa.array(trees.value[nodes], mask=is_split),
    }


def _fill_missing(rows: pa.StructArray, field_name: str, default: float) -> np.ndarray:
    values = rows.field(field_name).cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.where(np.isnan(values), default, values)


def _deserialize_trees(nodes: pa.StructArray, input_names: pa.Array) -> Trees:
    """Rebuild trees from node rows, which may be in any order."""
    tree_no, node_no = (
        _fill_missing(nodes, name, 0).astype(int) for name in ("tree_no", "node_no")
    )
    node_key = (tree_no << 32) + node_no
    sort_order = np.argsort(node_key)
    feature_idx = pc.index_in(nodes.field("feature"), input_names)
    is_split = feature_idx.is_valid().to_numpy(zero_copy_only=False)
    children = np.column_stack(
        [
            np.where(is_split, _fill_missing(nodes, side, 0).astype(int), node_no)
            for side in ("left_no", "right_no")
        ]
    )
    trees = Trees(
        np.flatnonzero(node_no == 0),
        len(nodes),
        sort_order[
            np.searchsorted(
                node_key, (tree_no[:, None] << 32) + children, sorter=sort_order
            )
        ],
        feature_idx.fill_null(0).to_numpy().astype(int),
        np.where(is_split, _fill_missing(nodes, "threshold", np.inf), np.inf),
        *(_fill_missing(nodes, name, 0) for name in ("cover", "gain", "leaf_value")),
    )
    return trees.limited(trees.roots, trees.depth)


def _deserialize_estimator(
    candidate: str,
    intercept: float,
    inputs: pa.StructArray,
    nodes: pa.StructArray,
    layers: list,
) -> Estimator:
    if candidate == "logistic":
        return LinearModel(intercept, _fill_missing(inputs, "weight", 0))
    if candidate in TREE_MODELS:
        averaged = candidate == "forest"
        return Ensemble(
            _deserialize_trees(nodes, inputs.field("feature")),
            0.0 if averaged else intercept,
            averaged,
        )
    if not layers:
        return BaselineEstimator(intercept)
    layers = [
        (
            np.reshape(layer["weights"], (-1, len(layer["bias"]))),
            np.array(layer["bias"]),
        )
        for layer in layers
    ]
    if candidate == "svm":
        (landmarks, gamma), (weights, bias), (slope, offset) = layers
        return KernelMachine(
            landmarks.T.copy(), gamma[0], weights[:, 0], bias[0], slope[0, 0], offset[0]
        )
    return Network(layers)


def deserialize_models(table: pa.Table, features: Sequence[str]) -> Iterator[Model]:
    """Yield the models in a table of records, skipping versions that were registered without parameters."""
    for row_idx in range(table.num_rows):
        candidate = table["candidate"][row_idx].as_py()
        intercept = table["intercept"][row_idx].as_py()
        if intercept is None:
            continue
        inputs = table["inputs"][row_idx].values
        layers = (
            table["layers"][row_idx].as_py() if "layers" in table.column_names else []
        )
        estimator = _deserialize_estimator(
            candidate, intercept, inputs, table["nodes"][row_idx].values, layers
        )
        if isinstance(estimator, BaselineEstimator):
            preprocessor = Preprocessor.selecting(
                [features.index(LAST_RETURN_COL)] if candidate == "persistence" else []
            )
        else:
            preprocessor = Preprocessor(
                np.array(
                    [
                        features.index(name)
                        for name in inputs.field("feature").to_pylist()
                    ],
                    int,
                ),
                _fill_missing(inputs, "clip_low", -np.inf),
                _fill_missing(inputs, "clip_high", np.inf),
                _fill_missing(inputs, "center", 0),
                _fill_missing(inputs, "divisor", 1),
            )
        yield Model(candidate, preprocessor, estimator)
