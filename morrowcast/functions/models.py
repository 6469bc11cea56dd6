"""Evaluate stored models as Column expressions, so that scoring needs no Python worker.

:func:`compile_model` converts a model row once into a struct that references inputs and child nodes by array index.
:func:`predict_probability` then evaluates that struct on the feature array ``x``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from morrowcast.columns import FEATURES, LAST_RETURN_COL
from morrowcast.sources.tables import MODEL_PARAMETER_FIELDS

MODEL_COL = "_model"


def _let_sql(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let-style ``bindings``, each evaluated once. Later bindings may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _array_sum_sql(terms: str) -> str:
    return f"aggregate({terms}, 0D, (so_far, term) -> so_far + term)"


def _sigmoid_sql(margin: str) -> str:
    return f"1 / (1 + exp(-greatest({margin}, -700D)))"


def _inputs_sql(features: Sequence[str]) -> str:
    defaults = {
        "clip_low": "'-inf'",
        "clip_high": "'inf'",
        "center": 0,
        "divisor": 1,
        "weight": 0,
    }
    fields = (
        f"coalesce(nanvl(one.{name}, NULL), double({value})) AS {name}"
        for name, value in defaults.items()
    )
    feature_index = (
        f"int(array_position(array({', '.join(map(repr, features))}), one.feature)) - 1"
    )
    return f"transform(inputs, one -> struct({feature_index} AS place, {', '.join(fields)}))"


def _trees_sql() -> str:
    """Build a struct of ``nodes`` (``number`` is the leaf value or split threshold), ``roots`` and one step per level."""

    def child_index_sql(side: str) -> str:
        at_or_before_child = f"get(ordered, at + stride).address <= struct(own.address.tree, bigint(own.node.{side}_no) AS no)"
        binary_search = f"aggregate(strides, 0, (at, stride) -> IF({at_or_before_child}, at + stride, at))"
        return f"IF(own.node.feature IS NULL, NULL, {binary_search})"

    node_key = "struct(node.tree_no AS tree, bigint(node.node_no) AS no)"
    linked_nodes = f"""transform(ordered, own -> struct(
        int(array_position(input_names, own.node.feature)) - 1 AS input,
        IF(own.node.feature IS NULL, own.node.leaf_value, own.node.threshold) AS number,
        {child_index_sql("left")} AS low, {child_index_sql("right")} AS high))"""
    filter_split_nodes = "filter({}, node -> node.input IS NOT NULL)".format
    next_level = filter_split_nodes(
        "flatten(transform(walk.level, node -> array(linked[node.low], linked[node.high])))"
    )
    level_traversal = f"""aggregate(linked, struct({filter_split_nodes("roots")} AS level, 0 AS depth),
        (walk, _) -> IF(size(walk.level) = 0, walk, struct({next_level} AS level, walk.depth + 1 AS depth)))"""
    return _let_sql(
        f"struct(linked AS nodes, roots AS roots, array_repeat(true, {level_traversal}.depth) AS steps)",
        input_names="inputs.feature",
        ordered=f"sort_array(transform(nodes, node -> struct({node_key} AS address, node AS node)))",
        strides="transform(sequence(int(log2(size(ordered) + 1)), 0), bits -> shiftleft(1, bits))",
        linked=linked_nodes,
        roots="filter(linked, (_, at) -> ordered[at].address.no = 0)",
    )


def compile_model(columns: Sequence[str], features: Sequence[str] = FEATURES) -> Column:
    """Build ``MODEL_COL`` for a table of stored models with these ``columns``; null for models without parameters."""
    layers = (
        "layers"
        if "layers" in columns
        else f"cast(NULL AS {MODEL_PARAMETER_FIELDS['layers']})"
    )
    last_return_index = (
        features.index(LAST_RETURN_COL) if LAST_RETURN_COL in features else "int(NULL)"
    )
    fields = f"{_inputs_sql(features)} AS inputs, {_trees_sql()} AS trees, {layers} AS layers, {last_return_index} AS last_move"
    return expr(
        f"IF(intercept IS NULL, NULL, struct(candidate, intercept, {fields}))"
    ).alias(MODEL_COL)


def _preprocess_sql(x: str) -> str:
    clipped = f"least(greatest({x}[one.place], one.clip_low), one.clip_high)"
    return f"transform(model.inputs, one -> try_divide({clipped} - one.center, one.divisor))"


_LEAF_SUM_SQL = _let_sql(
    _array_sum_sql(
        """transform(model.trees.roots, root -> aggregate(model.trees.steps, root, (node, _) ->
        IF(node.input IS NULL, node, linked[IF(z[node.input] <= node.number, node.low, node.high)])).number)"""
    ),
    linked="model.trees.nodes",
)


def _layer_sql(
    inputs: str, layer: str, term_template: str, output_template: str
) -> str:
    """Build a layer's forward pass: for each unit, sum ``term_template`` over the inputs and apply ``output_template``.

    ``term_template`` can reference ``signal`` and its ``{weight}``; ``output_template`` can reference the unit's ``bias``.
    """
    terms = f"transform(signals, (signal, i) -> {term_template.format(weight='own.weights[i * size(own.bias) + j]')})"
    return _let_sql(
        f"transform(own.bias, (bias, j) -> {output_template.format(_array_sum_sql(terms))})",
        signals=inputs,
        own=layer,
    )


def _affine_sql(inputs: str, layer: str, output_template: str = "bias + {}") -> str:
    return _layer_sql(inputs, layer, "signal * {weight}", output_template)


def _network_margin_sql() -> str:
    hidden_layers = "slice(model.layers, 1, size(model.layers) - 1)"
    activations = f"aggregate({hidden_layers}, z, (before, layer) -> {_affine_sql('before', 'layer', 'greatest(bias + {}, 0D)')})"
    return f"{_affine_sql(activations, 'element_at(model.layers, -1)')}[0]"


def _calibrated_kernel_margin_sql() -> str:
    kernel = _layer_sql(
        "z", "model.layers[0]", "pow(signal - {weight}, 2)", "exp(-bias * {})"
    )
    return (
        f"{_affine_sql(_affine_sql(kernel, 'model.layers[1]'), 'model.layers[2]')}[0]"
    )


def predict_probability() -> Column:
    """Return P(up) from ``MODEL_COL`` for the feature array ``x``; null if either is null or the result is undefined."""
    dot_product = _array_sum_sql(
        "zip_with(z, model.inputs, (value, one) -> value * one.weight)"
    )
    probability_sql = f"""CASE
        WHEN model.candidate = 'logistic' THEN {_sigmoid_sql(f"model.intercept + {dot_product}")}
        WHEN model.candidate = 'boosted' THEN {_sigmoid_sql(f"model.intercept + {_LEAF_SUM_SQL}")}
        WHEN model.candidate = 'forest' THEN {_LEAF_SUM_SQL} / greatest(size(model.trees.roots), 1)
        WHEN model.candidate = 'persistence' THEN double(x[model.last_move] > 0)
        WHEN coalesce(array_size(model.layers), 0) = 0 THEN model.intercept
        WHEN model.candidate = 'svm' THEN {_sigmoid_sql(_calibrated_kernel_margin_sql())}
        ELSE {_sigmoid_sql(_network_margin_sql())} END"""
    return expr(
        f"IF(x IS NULL, NULL, nanvl({_let_sql(probability_sql, model=MODEL_COL, z=_preprocess_sql('x'))}, NULL))"
    )


def sum_leaf_values(rows: str) -> Column:
    """Sum the leaf values across the trees of ``MODEL_COL`` for the ``x`` field of each struct in the array ``rows``."""
    return expr(
        _let_sql(
            f"transform({rows}, asked -> {_let_sql(_LEAF_SUM_SQL, z=_preprocess_sql('asked.x'))})",
            model=MODEL_COL,
        )
    )
