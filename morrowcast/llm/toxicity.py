"""A toxicity classifier trained to reduce bias from identity terms.

The model is a sparse logistic regression on tokens and token prefixes. It scores overlapping windows of tokens and
takes the maximum per text, so a long text neither dilutes a toxic passage nor accumulates a high score from benign words.

Some identity terms appear mostly in toxic training examples, so a naive model learns the terms themselves. Counterfactual
logit pairing (Garg et al. 2019) prevents that: every labelled sentence with an identity term is paired with copies in
which the term is swapped, and the change in score is penalised.

Feature counting and selection run in Spark; only a few windows per example are collected to the driver for fitting.
Scoring is a single pass over each full text and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
)

from morrowcast.functions.numeric import hashed_uniform
from morrowcast.learners.linear import sigmoid
from morrowcast.llm.frames import (
    slice_by_bytes,
    map_arrow_batches,
    map_arrow_partitions,
    select_texts,
)
from morrowcast.llm.identity_terms import IDENTITY_GROUPS, IdentityTermSwapper
from morrowcast.llm.ragged import RaggedArray, lengths_to_offsets
from morrowcast.llm.words import (
    deduplicate_per_row,
    hash_strings,
    splitmix64_mix,
    split_tokens,
)
from morrowcast.runtime import distribute_package
from morrowcast.sources.scratch import ScratchSpace

DEFAULT_THRESHOLD = 0.5

# Number of tokens between window starts. Each window is two strides long.
WINDOW_STRIDE = 64

# Prefix lengths used as additional features, so that inflected and compound forms share weights.
_STEM_LENGTHS = (4, 5, 6, 7)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    At most ``max_examples`` labelled documents are sampled by a hash of their ids. Each contributes its
    ``windows_per_example`` highest-scoring windows and its lowest-scoring one. The ``max_pairs`` most frequent distinct
    counterfactual feature differences are added. These three settings bound the data collected to the driver.

    A feature is selected if it is over ``min_odds`` times as frequent in toxic texts as in clean ones, at a significance
    level that allows at most about ``chance_features`` false positives across all tested features. ``pairing`` weights
    the squared logit difference of each counterfactual pair relative to the log loss of one example; 0 disables it.
    ``label_noise`` is the assumed fraction of clean texts mislabelled as toxic, which keeps the model from overfitting
    to them. The lowest-scoring window of a toxic text is also a positive example with weight ``mildest_weight``;
    otherwise the model would never have to learn that a single insult makes a text toxic.
    """

    max_examples: int = 100_000
    windows_per_example: int = 4
    max_pairs: int = 100_000
    chance_features: float = 0.05
    min_odds: float = 3.0
    label_noise: float = 0.005
    mildest_weight: float = 0.1
    l1: float = 0.3
    pairing: float = 1.0
    steps: int = 300
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS


class WindowFeatures(NamedTuple):
    """A sparse matrix with one row per window that has an in-vocabulary feature. ``text`` holds each row's text index."""

    text: np.ndarray
    columns: RaggedArray
    values: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns.owners,
            weights[self.columns.values] * self.values,
            len(self.text),
        )

    def take(self, indices: np.ndarray) -> WindowFeatures:
        values = RaggedArray(self.values, self.columns.offsets).take(indices).values
        return WindowFeatures(self.text[indices], self.columns.take(indices), values)

    @property
    def last_ranks(self) -> np.ndarray:
        return np.bincount(self.text)[self.text] - 1

    def ranks(self, scores: np.ndarray) -> np.ndarray:
        """Return each window's zero-based rank within its text, by descending ``scores``."""
        return np.argsort(np.lexsort((-scores, self.text))) - self.text.searchsorted(
            self.text
        )


def _features(tokens: pa.Array) -> RaggedArray:
    """Return the hashes of each token and of its stems."""
    hashes = [splitmix64_mix(hash_strings(tokens))]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens, 0, length).dictionary_encode()
        hashes.append(hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    length_mask = pc.utf8_length(tokens).to_numpy()[:, None] >= np.array(
        [0, *_STEM_LENGTHS]
    )
    return RaggedArray(
        np.column_stack(hashes)[length_mask].view(np.int64),
        lengths_to_offsets(length_mask.sum(axis=1)),
    )


def _extract_window_features(
    tokens: pa.Array,
    texts: RaggedArray,
    vocabulary: np.ndarray,
    clean_rates: np.ndarray,
) -> WindowFeatures:
    """Count, per window, the distinct tokens that have each feature of the sorted ``vocabulary``.

    In a long text, tokens that also appear in clean texts will co-occur in some window by chance. Counts are therefore
    divided by ``1 + ln(1 + e)``, where e is the feature's expected count in a clean text of the same length.
    """
    features = _features(tokens)
    vocab_features = features.keep(np.isin(features.values, vocabulary))
    vocab_features = RaggedArray(
        vocabulary.searchsorted(vocab_features.values), vocab_features.offsets
    )
    positions = np.flatnonzero((vocab_features.lengths > 0)[texts.values])
    text_idx = texts.offsets.searchsorted(positions, "right") - 1
    window_offsets = lengths_to_offsets(texts.lengths // WINDOW_STRIDE + 1)
    last_window_idx = (
        window_offsets[text_idx]
        + (positions - texts.offsets[text_idx]) // WINDOW_STRIDE
    )
    window_token_keys = np.r_[
        last_window_idx, np.maximum(last_window_idx - 1, window_offsets[text_idx])
    ] * len(tokens) + np.tile(texts.values[positions], 2)
    window_idx, token_idx = np.divmod(np.unique(window_token_keys), max(len(tokens), 1))
    token_features = vocab_features.take(token_idx)
    vocab_size = max(len(vocabulary), 1)
    cells, counts = np.unique(
        window_idx[token_features.owners] * vocab_size + token_features.values,
        return_counts=True,
    )
    window_idx, feature_idx = np.divmod(cells, vocab_size)
    text_idx = window_offsets.searchsorted(window_idx, "right") - 1
    row_starts = np.flatnonzero(np.diff(window_idx, prepend=-1))
    values = counts / (1 + np.log1p(texts.lengths[text_idx] * clean_rates[feature_idx]))
    return WindowFeatures(
        text_idx[row_starts],
        RaggedArray(feature_idx.astype(np.int32), np.r_[row_starts, len(cells)]),
        values,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes, their per-token rates in clean texts, their weights and the intercept."""

    vocabulary: np.ndarray
    clean_rates: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        windows = _extract_window_features(
            *split_tokens(texts), self.vocabulary, self.clean_rates
        )
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, windows.text, windows.sums(self.weights))
        return sigmoid(self.intercept + max_scores)

    def score(self, text_col: Column | str) -> Column:
        """Return the toxicity probability of a text of any length. Null or empty texts score as having no known tokens."""

        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = slice_by_bytes(pa.record_batch({"text": texts}))
            return pa.array(
                np.concatenate(
                    [[], *(self.probabilities(chunk["text"]) for chunk in chunks)]
                )
            )

        distribute_package(SparkSession.active())
        return arrow_udf(toxicity, "double")(text_col)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            pa.table({name: [value] for name, value in vars(self).items()})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        row = spark.read.parquet(path).first()
        return cls(
            np.array(row.vocabulary, np.int64),
            np.array(row.clean_rates),
            np.array(row.weights),
            row.intercept,
        )


def _count_features(batch: pa.RecordBatch) -> tuple:
    """Count each feature over the distinct tokens of each text, by label. The null feature holds the token totals."""
    tokens, texts = split_tokens(batch["text"])
    features, texts = _features(tokens), deduplicate_per_row(texts)
    hashes, codes = np.unique(features.values, return_inverse=True)
    is_toxic = np.repeat(batch["toxic"].to_numpy() == 1, texts.lengths)
    token_counts = (
        np.bincount(texts.values[mask], minlength=len(tokens))
        for mask in (is_toxic, ~is_toxic)
    )
    feature_counts = (
        np.r_[np.bincount(codes, counts[features.owners], len(hashes)), counts.sum()]
        for counts in token_counts
    )
    return pa.concat_arrays([pa.array(hashes), pa.nulls(1, pa.int64())]), *(
        counts.astype(np.int64) for counts in feature_counts
    )


def _fit_initial_model(
    examples_df: DataFrame, config: TrainingConfig, scratch: ScratchSpace
) -> ToxicityModel:
    """Select the features associated with toxicity using a G-test, and weight them by their log odds ratio."""

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            when(n > 0, n * log(try_divide(n, toxic + clean))).otherwise(0.0)
            for n in (toxic, clean)
        )

    toxic, clean = col("toxic"), col("clean")
    counts_df = map_arrow_batches(
        examples_df, _count_features, "feature long, toxic long, clean long"
    ).groupBy("feature")
    counts_df = counts_df.agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    counts_df = scratch.store(counts_df.filter("toxic > 0 OR feature IS NULL"))
    _, n_toxic_tokens, n_clean_tokens = counts_df.filter("feature IS NULL").first() or (
        None,
        0,
        0,
    )
    total_toxic = lit(float(n_toxic_tokens))
    total_clean = lit(float(n_clean_tokens))
    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    min_likelihood_ratio = max(counts_df.count(), 1) / config.chance_features
    is_significant = alt_log_likelihood - log_likelihood(
        total_toxic, total_clean
    ) >= math.log(min_likelihood_ratio)
    n_toxic_texts, n_clean_texts = examples_df.agg(
        count_if(toxic == 1), count_if(toxic == 0)
    ).first()
    exceeds_min_odds = toxic * n_clean_texts > config.min_odds * clean * n_toxic_texts
    has_higher_token_rate = toxic * total_clean > clean * total_toxic
    selected_features = (
        counts_df.dropna(subset="feature")
        .filter(exceeds_min_odds & has_higher_token_rate & is_significant)
        .toArrow()
        .sort_by("feature")
    )
    vocabulary, toxic_counts, clean_counts = (
        column.to_numpy() for column in selected_features.columns
    )
    odds_ratios = (
        (toxic_counts + 0.5)
        * (n_clean_tokens - clean_counts + 0.5)
        / ((clean_counts + 0.5) * (n_toxic_tokens - toxic_counts + 0.5))
    )
    return ToxicityModel(
        vocabulary, clean_counts / max(n_clean_tokens, 1), np.log(odds_ratios), 0.0
    )


def _build_example_rows(
    labels: pa.Array,
    tokens: pa.Array,
    texts: RaggedArray,
    initial_model: ToxicityModel,
    top_k: int,
) -> tuple:
    """Return each example's label with the columns and values of its ``top_k`` windows and its lowest-scoring one."""
    windows = _extract_window_features(
        tokens, texts, initial_model.vocabulary, initial_model.clean_rates
    )
    ranks = windows.ranks(windows.sums(initial_model.weights))
    windows = windows.take(
        np.flatnonzero((ranks < top_k) | (ranks == windows.last_ranks))
    )
    text_offsets = pa.array(
        windows.text.searchsorted(np.arange(len(texts) + 1)), pa.int32()
    )
    sparse_arrays = windows.columns, RaggedArray(
        windows.values, windows.columns.offsets
    )
    return labels, *(
        pa.ListArray.from_arrays(text_offsets, array.to_lists())
        for array in sparse_arrays
    )


def _build_counterfactual_rows(
    pairs: Sequence[tuple[str, str]], vocabulary: np.ndarray
) -> tuple:
    """Return one unlabelled, single-window row per pair: the sentence's feature counts minus its counterfactual's."""
    tokens, sentences = split_tokens(
        pa.array([sentence for pair in pairs for sentence in pair])
    )
    features = _features(tokens)
    sentences = deduplicate_per_row(sentences)
    sentence_features = (
        features.keep(np.isin(features.values, vocabulary))
        .take(sentences.values)
        .joined(sentences.offsets)
    )
    vocab_size = max(len(vocabulary), 1)
    cells, cell_idx = np.unique(
        sentence_features.owners // 2 * vocab_size
        + vocabulary.searchsorted(sentence_features.values),
        return_inverse=True,
    )
    deltas = np.bincount(cell_idx, 1 - 2 * (sentence_features.owners % 2), len(cells))
    pair_idx, feature_idx = np.divmod(cells[deltas != 0], vocab_size)
    offsets = pair_idx.searchsorted(np.arange(len(pairs) + 1))
    row_offsets = pa.array(range(len(pairs) + 1), pa.int32())
    sparse_arrays = (
        RaggedArray(values, offsets).to_lists()
        for values in (feature_idx, deltas[deltas != 0])
    )
    return [None] * len(pairs), *(
        pa.ListArray.from_arrays(row_offsets, array) for array in sparse_arrays
    )


def _build_training_rows(
    examples_df: DataFrame,
    initial_model: ToxicityModel,
    config: TrainingConfig,
    scratch: ScratchSpace,
) -> pa.Table:
    """Collect the deduplicated example and counterfactual rows, each with its ``count``."""
    swapper = IdentityTermSwapper(config.identity_groups)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        identity_terms = pa.array(list(swapper.peers), pa.string())
        for batch in batches:
            tokens, texts = split_tokens(batch["text"])
            yield _build_example_rows(
                batch["toxic"], tokens, texts, initial_model, config.windows_per_example
            )
            has_identity_term = (
                texts.keep(
                    pc.is_in(tokens, identity_terms).to_numpy(zero_copy_only=False)[
                        texts.values
                    ]
                ).lengths
                > 0
            )
            if pairs := [
                pair
                for text in batch["text"].filter(has_identity_term).to_pylist()
                for pair in swapper.pairs(text)
            ]:
                yield _build_counterfactual_rows(pairs, initial_model.vocabulary)

    features_df = map_arrow_partitions(
        examples_df,
        featurize,
        "toxic int, columns array<array<int>>, values array<array<double>>",
    )
    distinct_df = scratch.store(
        features_df.groupBy(*features_df.columns)
        .count()
        .withColumn("order", xxhash64(*features_df.columns))
    )
    pairs_df = (
        distinct_df.filter("toxic IS NULL")
        .orderBy(desc("count"), "order")
        .limit(config.max_pairs)
    )
    return distinct_df.dropna(subset="toxic").union(pairs_df).toArrow().sort_by("order")


def _fit(
    rows: pa.Table, initial_model: ToxicityModel, config: TrainingConfig
) -> ToxicityModel:
    """Minimise log loss plus the pairing and L1 penalties over non-negative weights, using projected Adam."""
    columns, values = (
        pc.list_flatten(rows[name]).combine_chunks() for name in ("columns", "values")
    )
    row_idx = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["columns"]).to_numpy()
    )
    windows = WindowFeatures(
        row_idx, RaggedArray.of_lists(columns), values.flatten().to_numpy()
    )
    labels = rows["toxic"].fill_null(-1).to_numpy()
    counts = rows["count"].to_numpy()
    window_idx = windows.columns.owners
    parameters, first_moment, second_moment = (
        np.zeros(len(initial_model.vocabulary) + 1) for _ in range(3)
    )
    weights = parameters[1:]
    label_noise = config.label_noise
    for step in range(1, config.steps + 1):
        window_scores = windows.sums(weights)
        ranks = windows.ranks(window_scores)
        is_max_window = ranks == 0
        is_min_toxic_window = (ranks == windows.last_ranks) & (labels[row_idx] == 1)
        row_scores = np.bincount(row_idx, window_scores * is_max_window, len(labels))
        proba = sigmoid(parameters[0] + row_scores)
        # Replace each toxic label with the posterior probability that it is correct rather than label noise.
        soft_labels = labels * proba / (label_noise + (1 - label_noise) * proba)
        errors = counts * np.where(
            labels < 0, 2 * config.pairing * row_scores, proba - soft_labels
        )
        min_window_errors = (
            config.mildest_weight
            * is_min_toxic_window
            * counts[row_idx]
            * (sigmoid(parameters[0] + window_scores) - 1)
        )
        gradient_terms = (errors[row_idx] * is_max_window + min_window_errors)[
            window_idx
        ] * windows.values
        weight_gradient = (
            np.bincount(windows.columns.values, gradient_terms, len(weights))
            + config.l1
        )
        # Add one clean, empty pseudo-example so that a model trained without examples rejects nothing.
        gradient = np.r_[
            errors[labels >= 0].sum()
            + min_window_errors.sum()
            + sigmoid(parameters[:1]),
            weight_gradient,
        ]
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = 0.3 * (1 - (step - 1) / config.steps)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    is_nonzero = weights > 0
    return ToxicityModel(
        initial_model.vocabulary[is_nonzero],
        initial_model.clean_rates[is_nonzero],
        weights[is_nonzero],
        float(parameters[0]),
    )


def _sample(labels_df: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` labels with the smallest id hashes, pre-filtering to limit the number of rows sorted."""
    sample_key = hashed_uniform(0, "doc_id")
    return (
        labels_df.filter(sample_key * labels_df.count() <= 2 * size + 100)
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )


def train_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the texts of ``docs_df`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels_df``.

    Other labels and null ids are ignored, and a document with both labels counts as toxic. Duplicate documents count
    once per occurrence. Features come from the text only. With no training examples, every text scores close to 0.
    """
    valid_labels_df = labels_df.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(toxic AS double) AS toxic"
    )
    valid_labels_df = (
        valid_labels_df.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(max(toxic)) toxic"))
    )
    with ScratchSpace(docs_df.sparkSession, "toxicity") as scratch:
        sample_df = scratch.store(
            _sample(scratch.store(valid_labels_df), config.max_examples)
        )
        examples_df = (
            select_texts(docs_df)
            .join(broadcast(sample_df), "doc_id")
            .select("toxic", "text")
        )
        initial_model = _fit_initial_model(examples_df, config, scratch)
        return _fit(
            _build_training_rows(examples_df, initial_model, config, scratch),
            initial_model,
            config,
        )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with all columns. Rows are scored independently."""
    return docs_df.filter(model.score("text") < threshold)
