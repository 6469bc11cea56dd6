"""A feed-forward network with ReLU layers, dropout and early stopping.

A single series is trained with plain mini-batch SGD. A panel's rows are hash-partitioned across a configured number of
``replicas``. Each runs SGD on its rows for an epoch, and their updates are averaged. The mean of R updates makes only
1/R of the progress of plain SGD, so a line search scales it up as far as that lowers the training loss, and Nesterov
momentum makes up for the rest (Chen and Huo 2016). The model depends only on the hyperparameters and the rows, never
on their physical partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, chain, pairwise

import numpy as np

from morrowcast.learners.linear import Estimator, log_loss_sum, sigmoid
from morrowcast.learners.sample import Block, Sample, add_sums
from morrowcast.learners.scores import auc

Layers = list[tuple[np.ndarray, np.ndarray]]

# SGD noise far exceeds float32 rounding error, and float32 is about twice as fast as float64.
_FLOAT_DTYPE = np.float32


@dataclass(frozen=True)
class Network(Estimator):
    """A fitted network. ``history`` holds the training loss, holdout loss and holdout AUC of each completed epoch."""

    layers: Layers
    history: Sequence[tuple[float, float, float]] = ()
    best_epoch: int = 0
    n_holdout: int = 0

    def margin(self, z: np.ndarray) -> np.ndarray:
        for weights, bias in self.layers[:-1]:
            z = z @ weights
            z += bias
            np.maximum(z, 0, out=z)
        weights, bias = self.layers[-1]
        return (z @ weights + bias)[:, 0]


def unflatten_layers(flat_weights: np.ndarray, widths: Sequence[int]) -> Layers:
    """Return (weights, bias) views per layer of a flat parameter vector. Leading axes index stacked networks."""
    layers, start = [], 0
    for n_in, n_out in pairwise(widths):
        end = start + (n_in + 1) * n_out
        layer_params = flat_weights[..., start:end].reshape(
            *flat_weights.shape[:-1], n_in + 1, n_out
        )
        layers.append((layer_params[..., :-1, :], layer_params[..., -1, :]))
        start = end
    return layers


def descend(
    layers: Layers,
    z: np.ndarray,
    label: np.ndarray,
    survivors: Sequence[np.ndarray],
    rate: float | np.ndarray,
) -> np.ndarray:
    """Take one in-place SGD step on a batch's mean cross-entropy and return its log-odds from before the step.

    ``survivors`` holds the scaled dropout mask of each hidden layer. For stacked networks, ``rate`` is a column of
    learning rates.
    """
    activations, masks = [z], []
    for (weights, bias), dropout_mask in zip(layers, survivors):
        hidden = activations[-1] @ weights
        hidden += bias[..., None, :]
        mask = (hidden > 0).astype(dropout_mask.dtype)
        mask *= dropout_mask
        hidden *= mask
        masks.append(mask)
        activations.append(hidden)
    log_odds = ((activations[-1] @ layers[-1][0])[..., 0] + layers[-1][1]).astype(float)
    delta = ((sigmoid(log_odds) - label) * (rate / len(label))).astype(z.dtype)[
        ..., None
    ]
    for (weights, bias), activation in zip(reversed(layers), reversed(activations)):
        input_delta = None
        if masks:
            # With a single output unit, matmul is much slower than the equivalent elementwise product.
            input_delta = (
                delta * weights.mT if delta.shape[-1] == 1 else delta @ weights.mT
            )
            input_delta *= masks.pop()
        weights -= activation.mT @ delta
        bias -= delta.sum(axis=-2)
        delta = input_delta
    return log_odds


@dataclass(frozen=True)
class _TrainingPlan:
    """The training and holdout day ranges, their row counts, and the number of replicas."""

    trained: tuple[int, int]
    held: tuple[int, int]
    n_train: int
    n_holdout: int
    n_replicas: int

    @classmethod
    def of(cls, sample: Sample, holdout_share: float, n_replicas: int) -> _TrainingPlan:
        """Hold out the latest ``holdout_share`` of the days, but only if they contain both labels."""
        days = sample.days
        n_holdout_days = round(Fraction(str(holdout_share)) * len(sample.days))
        holdout_start = days[-1] + 1
        last_day = days[-1]
        n_holdout = 0
        if 0 < n_holdout_days < len(days):
            cutoff = days[-n_holdout_days]
            counts = sample.total(
                lambda block: np.bincount(
                    block.between(cutoff, last_day).label.astype(int), minlength=2
                )
            )
            if counts.all():
                holdout_start = cutoff
                n_holdout = int(counts.sum())
        return cls(
            (days[0], holdout_start - 1),
            (holdout_start, last_day),
            sample.n_rows - n_holdout,
            n_holdout,
            n_replicas,
        )

    def full_stretch(self, batch_size: int) -> float:
        """Return the maximum step scale: the ratio of plain SGD's progress per epoch to that of the replica average."""
        return min(self.n_replicas, max(self.n_train / batch_size, 1))


@dataclass
class _TrainingState:
    """Training state for one hyperparameter setting.

    Replicas start each epoch from ``ahead``, the Nesterov lookahead point (weights plus momentum). ``stretch`` is the
    step scale applied to their averaged update.
    """

    params: Mapping
    widths: tuple[int, ...]
    seed: int
    plan: _TrainingPlan
    stretch: float
    weights: np.ndarray
    ahead: np.ndarray
    best_weights: np.ndarray
    best_epoch: int = 0
    best_score: float = -np.inf
    history: list[tuple[float, float, float]] = field(default_factory=list)

    @classmethod
    def start(
        cls, sample: Sample, params: Mapping, seed: int, plan: _TrainingPlan
    ) -> _TrainingState:
        widths = (sample.n_inputs, *params["layers"], 1)
        flat_weights = np.zeros(
            sum((n_in + 1) * n_out for n_in, n_out in pairwise(widths))
        )
        rng = np.random.default_rng(seed)
        for depth, (weights, _) in enumerate(unflatten_layers(flat_weights, widths)):
            gain = 2 if depth < len(params["layers"]) else 1
            weights[:] = rng.normal(0, np.sqrt(gain / len(weights)), weights.shape)
        step_scale = plan.full_stretch(params["batch_size"])
        return cls(
            params,
            widths,
            seed,
            plan,
            step_scale,
            flat_weights,
            flat_weights.astype(_FLOAT_DTYPE),
            flat_weights,
        )

    @property
    def finished(self) -> bool:
        epochs = len(self.history)
        return (
            epochs >= self.params["max_epochs"]
            or epochs - self.best_epoch >= self.params["patience"]
        )

    @property
    def draws(self) -> tuple:
        """The grouping key shared by settings that use the same batches and dropout masks."""
        return (
            self.widths,
            self.params["batch_size"],
            self.params["dropout"],
            len(self.history),
        )

    def shuffled(self, rows: Block) -> tuple[Block, np.ndarray]:
        """Return ``rows`` shuffled for this epoch and a flat, scaled dropout mask. Smaller networks use a prefix of it."""
        keep_prob = _FLOAT_DTYPE(1 - self.params["dropout"])
        rng = np.random.default_rng([self.seed, len(self.history), rows.number])
        shuffled = rows[rng.permutation(len(rows))]
        draws = rng.random(len(rows) * sum(self.widths[1:-1]), _FLOAT_DTYPE)
        return shuffled, np.divide(draws < keep_prob, keep_prob, out=draws)

    def train(
        self,
        stacked_weights: np.ndarray,
        rates: np.ndarray,
        rows: Block,
        dropout: np.ndarray,
    ) -> list[float]:
        """Train stacked networks sharing :attr:`draws` in place on :meth:`shuffled` rows; return each one's summed loss."""
        layers = unflatten_layers(stacked_weights, self.widths)
        batch_size = self.params["batch_size"]
        n_rows = len(rows)
        unit_ranges = pairwise(accumulate(self.widths[1:-1], initial=0))
        masks = [
            dropout[n_rows * first : n_rows * end].reshape(n_rows, end - first)
            for first, end in unit_ranges
        ]
        log_odds = np.empty((len(stacked_weights), len(rows)))
        full_batch_size = min(batch_size, self.plan.n_train / self.plan.n_replicas)
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            label = rows.label[batch]
            batch_masks = [mask[batch] for mask in masks]
            # Scale down the learning rate for a partial last batch; otherwise a few rows could undo the epoch.
            if not start or len(label) < batch_size:
                batch_rates = rates[:, None] * len(label) / full_batch_size
            log_odds[:, batch] = descend(
                layers, rows.x[batch], label, batch_masks, batch_rates
            )
        return [
            log_loss_sum(rows.label, network_log_odds) for network_log_odds in log_odds
        ]

    @property
    def stretches(self) -> np.ndarray:
        """Line search candidates: the current step scale, halved repeatedly down to 1. The scale never increases."""
        return np.maximum(
            self.stretch / 2.0 ** np.arange(np.ceil(np.log2(self.stretch)) + 1), 1
        )

    def losses_along(self, change: np.ndarray, rows: Block) -> np.ndarray:
        """Return the summed loss after applying ``change`` at each step scale in :attr:`stretches`."""
        candidates = (
            unflatten_layers(
                (self.ahead + scale * change).astype(_FLOAT_DTYPE), self.widths
            )
            for scale in self.stretches
        )
        return np.array(
            [
                log_loss_sum(rows.label, Network(layers).margin(rows.x).astype(float))
                for layers in candidates
            ]
        )

    def update(self, change: np.ndarray) -> None:
        """Apply the averaged update. Momentum warms up over the epochs so that large early updates do not overshoot."""
        epochs = len(self.history)
        prev_weights = self.weights
        self.weights = self.ahead + self.stretch * change
        momentum = min(
            1 - self.stretch / self.plan.full_stretch(self.params["batch_size"]),
            epochs / (epochs + 2),
        )
        self.ahead = (
            self.weights + momentum * (self.weights - prev_weights)
            if momentum
            else self.weights
        ).astype(_FLOAT_DTYPE)

    def assess(self, holdout: Block) -> list[float]:
        """Return the summed holdout loss, the AUC times its row count, and that count (0 if the AUC is undefined)."""
        log_odds = Network(unflatten_layers(self.weights, self.widths)).margin(
            holdout.x
        )
        holdout_auc = auc(holdout.label, log_odds)
        n_auc_rows = 0 if np.isnan(holdout_auc) else len(holdout)
        return [
            log_loss_sum(holdout.label, log_odds),
            holdout_auc * n_auc_rows if n_auc_rows else 0.0,
            n_auc_rows,
        ]

    def record(
        self, train_loss_sum: float, loss_sum: float, auc_sum: float, n_auc_rows: float
    ) -> None:
        holdout_loss = loss_sum / self.plan.n_holdout if self.plan.n_holdout else np.nan
        holdout_auc = auc_sum / n_auc_rows if n_auc_rows else np.nan
        self.history.append(
            (train_loss_sum / self.plan.n_train, holdout_loss, holdout_auc)
        )
        score = holdout_auc if self.params["stop_on"] == "auc" else -holdout_loss
        if np.isnan(score) or score > self.best_score:
            self.best_weights, self.best_epoch, self.best_score = (
                self.weights,
                len(self.history),
                score,
            )


def _train_replica_epoch(
    running: Sequence[_TrainingState], runs: Iterator[Block]
) -> list[np.ndarray]:
    """Train one replica for an epoch. Return, per setting, the weight update with the summed loss appended."""
    group_keys = [state.draws for state in running]
    groups = [
        [idx for idx, key in enumerate(group_keys) if key == group_key]
        for group_key in dict.fromkeys(group_keys)
    ]
    groups.sort(key=lambda group: -sum(running[group[0]].widths))
    group_weights = [
        np.array([running[idx].ahead for idx in group]) for group in groups
    ]
    rates = np.array([state.params["rate"] for state in running], float)
    losses = np.zeros(len(running))
    for rows in runs:
        shuffle_cache = {}
        for group, stacked_weights in zip(groups, group_weights):
            first_state = running[group[0]]
            if (
                cache_key := (first_state.params["dropout"], len(first_state.history))
            ) not in shuffle_cache:
                shuffle_cache[cache_key] = first_state.shuffled(rows)
            losses[group] += first_state.train(
                stacked_weights, rates[group], *shuffle_cache[cache_key]
            )
    totals = [np.empty(len(state.ahead) + 1) for state in running]
    for idx, flat_weights in zip(chain(*groups), chain(*group_weights)):
        np.subtract(flat_weights, running[idx].ahead, out=totals[idx][:-1], dtype=float)
        totals[idx][-1] = losses[idx]
    return totals


def _evaluate_holdout(
    running: Sequence[_TrainingState], runs: Iterator[Block]
) -> np.ndarray:
    return sum(np.array([state.assess(rows) for state in running]) for rows in runs)


def _line_search_losses(
    moves: Sequence[tuple[_TrainingState, np.ndarray]], runs: Iterator[Block]
) -> list[np.ndarray]:
    return reduce(
        add_sums,
        (
            [state.losses_along(change, rows) for state, change in moves]
            for rows in runs
        ),
    )


def _run_epoch(
    sample: Sample, plan: _TrainingPlan, running: Sequence[_TrainingState]
) -> None:
    aggregate = partial(sample.over_replicas, plan.n_replicas)
    totals = aggregate(
        plan.trained, partial(_train_replica_epoch, running), _FLOAT_DTYPE
    )
    updates = [
        (state, total[:-1] / plan.n_replicas) for state, total in zip(running, totals)
    ]
    if scaled_updates := [update for update in updates if update[0].stretch > 1]:
        for (state, _), losses in zip(
            scaled_updates,
            aggregate(
                plan.trained, partial(_line_search_losses, scaled_updates), _FLOAT_DTYPE
            ),
        ):
            state.stretch = state.stretches[np.nan_to_num(losses, nan=np.inf).argmin()]
    for state, change in updates:
        state.update(change)
    holdout_metrics = (
        aggregate(plan.held, partial(_evaluate_holdout, running))
        if plan.n_holdout
        else np.zeros((len(running), 3))
    )
    for state, total, metrics in zip(running, totals, holdout_metrics):
        state.record(total[-1], *metrics)


def fit_network(
    sample: Sample, settings: Sequence[Mapping], seed: int
) -> list[Network]:
    """Fit one network per setting, keeping the weights of the best epoch, or of the last if there is no holdout set."""
    plan_keys = [
        (params["holdout_share"], params["replicas"] if sample.shared else 1)
        for params in settings
    ]
    plans = {key: _TrainingPlan.of(sample, *key) for key in set(plan_keys)}
    states = [
        _TrainingState.start(sample, params, seed, plans[key])
        for params, key in zip(settings, plan_keys)
    ]
    for plan in plans.values():
        while running := [
            state for state in states if state.plan is plan and not state.finished
        ]:
            _run_epoch(sample, plan, running)
    return [
        Network(
            unflatten_layers(state.best_weights, state.widths),
            state.history,
            state.best_epoch,
            state.plan.n_holdout,
        )
        for state in states
    ]
