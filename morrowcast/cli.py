"""The jobs as commands: ``python -m morrowcast --data DIR --work DIR <command>``.

The exit status is 1 if data breaks a contract or, where asked for, if drift raises an alert.
"""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from morrowcast.columns import CHAMPION, MODELS
from morrowcast.operators.features import get_training_rows
from morrowcast.operators.market import build_price_history
from morrowcast.operators.splits import is_development
from morrowcast.plans import (
    dataset,
    experiments,
    explanation,
    importing,
    ingestion,
    landing,
    monitoring,
    reporting,
    reproduction,
    retraining,
    serving,
    shared_models,
    shared_service,
    track_record,
    training,
)
from morrowcast.runtime import build_session
from morrowcast.settings import COMPACT_SEARCH_SETTINGS, DEFAULT_SETTINGS, Settings
from morrowcast.sources.deliveries import scan_files
from morrowcast.sources.shared_registry import SharedRegistry
from morrowcast.sources.tables import ContractError
from morrowcast.sources.workspace import Workspace
from morrowcast.streaming.drift import watch_drift
from morrowcast.streaming.inbox import read_inbox
from morrowcast.streaming.market import append_days, append_features, upsert_quotes
from morrowcast.streaming.serving import answer_requests, count_traffic


def _read_workspace_or_input(workspace: Workspace, own: str, given: str) -> DataFrame:
    """The table that an earlier command wrote to the workspace, else the input table."""
    return (
        workspace.table(own).read()
        if workspace.table(own).exists
        else workspace.source(given)
    )


def _features(workspace: Workspace, **period: date) -> DataFrame:
    """The stored features, of which only the years of a ``period`` are opened, else the whole input table."""
    stored = workspace.table("features").exists
    return (
        dataset.read_unvalidated_features(workspace, **period)
        if stored
        else workspace.source("feature_rows")
    )


def _load_market_data(workspace: Workspace, options: Namespace) -> list[DataFrame]:
    """The imported prices and events if there are any, else those of the input."""
    if workspace.table("imported/prices").exists:
        return [
            workspace.table(f"imported/{name}").read() for name in ("prices", "events")
        ]
    return [workspace.prices(options.live), workspace.source("event_timeline")]


def _resolve_shared_registry(
    workspace: Workspace, options: Namespace
) -> SharedRegistry:
    elsewhere = options.registry and SharedRegistry(workspace.spark, options.registry)
    return elsewhere or shared_service.default_registry(workspace)


def _predictions(workspace: Workspace) -> DataFrame:
    return _read_workspace_or_input(workspace, "training/predictions", "forecasts")


def _read_table_if_exists(workspace: Workspace, name: str) -> DataFrame | None:
    table = workspace.table(f"training/{name}")
    return table.read() if table.exists else None


def land(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Publish the complete, intact deliveries of a landing folder."""
    landing.land(workspace, options.landing, options.target)


def verify(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Audit a folder of files against their recorded digests."""
    landing.verify(workspace, scan_files(workspace.spark, options.folder))


def load(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Read a folder of price and event files into typed tables."""
    landing.load_prices(workspace, options.folder)
    landing.load_events(workspace, options.folder)


def import_csv(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Read prices and events from plain CSV paths; later commands build on them."""
    importing.import_market(workspace, options.prices, options.events)


def validate(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Check the raw prices and events."""
    dataset.validate(workspace, *_load_market_data(workspace, options), settings)


def featurize(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Build and store the training set."""
    dataset.featurize(workspace, *_load_market_data(workspace, options))


def train(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Tune, walk forward and refit all candidates of every series."""
    training.train(workspace, _features(workspace), settings)


def track(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Train as a new run of the experiment log, and list the settings that differ from the run before."""
    run_no = experiments.track(workspace, _features(workspace), settings)
    print("run", run_no)
    for name, (old, new) in experiments.changed_settings(
        workspace, max(run_no - 1, 1), run_no
    ).items():
        print(f"{name}: {old} -> {new}")


def report(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Evaluate the stored predictions."""
    reporting.report(workspace, _predictions(workspace), settings)


def promote(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Register each series' champion and challenger."""
    reporting.promote(
        workspace,
        _predictions(workspace),
        _read_table_if_exists(workspace, "models"),
        settings,
    )


def release(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Take the last training, or a run of the experiment log, into service."""
    trained_in = (
        experiments.results_of(workspace, options.run_no)
        if options.run_no
        else workspace
    )
    reporting.release(workspace, training.Trained.read(trained_in), settings)


def curves(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Publish the tables behind the figures of the stored predictions and registered models."""
    reporting.publish_curves(
        workspace, _predictions(workspace), workspace.registry(), settings
    )


def export(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Publish the predictions as CSV and JSON Lines."""
    reporting.export(workspace, _predictions(workspace))


def explain(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Explain models by shuffling and by Shapley values."""
    settings = (
        settings.changed({"explanation": {"models": options.models}})
        if options.models
        else settings
    )
    explanation.explain(
        workspace,
        _features(workspace),
        settings,
        _read_table_if_exists(workspace, "metrics.json"),
    )


def fit_shared(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Fit one model for all series and store it with its forecasts."""
    forecasts = shared_models.forecast(
        workspace, _features(workspace), options.model, settings
    )
    workspace.table(f"shared/{options.model}_forecasts").replace(forecasts)


def tune_shared(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Search the settings of models for all series."""
    development = _features(workspace, before=settings.validation.test_start)
    shared_models.search(workspace, development, options.models, settings)


def release_shared(
    workspace: Workspace, settings: Settings, options: Namespace
) -> None:
    """Walk the shared candidates forward and register one champion and challenger for all series."""
    shared_service.release(
        workspace,
        _features(workspace),
        _resolve_shared_registry(workspace, options),
        settings,
    )


def score_shared(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Answer the table of scoring requests with the registered shared models."""
    requests = workspace.source("score_requests")
    registry = _resolve_shared_registry(workspace, options)
    shared_service.answer_requests(
        workspace, requests, registry, options.live, settings
    )


def predict_shared(
    workspace: Workspace, settings: Settings, options: Namespace
) -> None:
    """Forecast every series' next move with a registered shared model."""
    shared_service.predict(
        workspace,
        _resolve_shared_registry(workspace, options),
        options.alias,
        options.live,
        settings,
    )


def explain_shared(
    workspace: Workspace, settings: Settings, options: Namespace
) -> None:
    """Explain models that fit-shared has saved on the out-of-sample days, against the development period."""
    start = settings.validation.test_start
    development = is_development(settings.validation)
    rows = get_training_rows(_features(workspace, since=start)).filter(~development)
    background = get_training_rows(_features(workspace, before=start)).filter(
        development
    )
    models = [
        shared_models.load_shared_model(workspace, candidate)
        for candidate in options.models
    ]
    shared_service.explain(workspace, rows, background, models, settings)


def report_panel(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Evaluate the stored predictions of all series together."""
    reporting.report_panel(workspace, _predictions(workspace), settings)


def settle(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Log the forecasts of the models in service, settle them against the next close and sum them up."""
    history = build_price_history(workspace.prices())
    events = workspace.source("event_timeline")
    track_record.track(
        history, events, workspace.registry(), workspace.path("track_record")
    )


def ingest(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Append the providers' new days to the live prices."""
    ingestion.ingest(workspace, options.end)


def predict(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Forecast every series' next move."""
    serving.predict(workspace, options.alias, options.live, settings)


def score(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Answer the table of scoring requests, and log the predictions served."""
    serving.serve(workspace, workspace.source("score_requests"), options.live, settings)


def monitor(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Check every series for drift."""
    monitoring.monitor(workspace, settings, options.fail_on_alert)


def daily(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Ingest, predict and monitor."""
    monitoring.run_daily_cycle(workspace, settings, options.end)


def retrain(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Ingest, then train, promote and explain the series that changed."""
    retraining.retrain(
        workspace, settings, options.force, options.ingest, options.explain
    )


def reproduce(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Bring all stages from delivered files to explanations up to date."""
    for stage in reproduction.reproduce(workspace, options.landing, settings):
        print(stage.name, "ran" if stage.ran else "skipped", stage.workspace.work_dir)


def stream(workspace: Workspace, settings: Settings, options: Namespace) -> None:
    """Process the Parquet files that arrive in an inbox folder."""
    table, job, *more = {
        "quotes": ("feed_quotes", upsert_quotes),
        "days": ("feed_quotes", append_days),
        "features": ("price_days", append_features),
        "requests": ("score_requests", answer_requests, settings),
        "drift": ("feature_rows", watch_drift, settings),
        "traffic": ("serving_log", count_traffic),
    }[options.job]
    writer = job(workspace, read_inbox(workspace.spark, options.inbox, table), *more)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="morrowcast", description=__doc__)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--work", required=True, help="folder for all results")
    parser.add_argument(
        "--settings", type=Path, help="JSON file of settings to override"
    )
    parser.add_argument(
        "--compact-search",
        action="store_true",
        help="tune over the smaller search space",
    )
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[[Workspace, Settings, Namespace], None],
    ) -> ArgumentParser:
        own = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        own.set_defaults(run=run)
        return own

    landing_options = command(land)
    landing_options.add_argument("landing")
    landing_options.add_argument("target")
    for run in (verify, load):
        command(run).add_argument("folder")
    import_options = command(import_csv)
    import_options.add_argument("prices")
    import_options.add_argument("events")
    predicting = [command(predict), command(predict_shared)]
    shared_scoring = command(score_shared)
    for own in predicting:
        own.add_argument("--alias", default=CHAMPION)
    for own in (command(release_shared), shared_scoring, predicting[1]):
        own.add_argument(
            "--registry",
            help="folder of the shared registry, by default shared/registry under --work",
        )
    for own in (
        command(validate),
        command(featurize),
        *predicting,
        command(score),
        shared_scoring,
    ):
        own.add_argument(
            "--snapshot", dest="live", action="store_false", help="ignore ingested days"
        )
    for run in (train, track, report, report_panel, promote, curves, export, settle):
        command(run)
    command(release).add_argument("--run-no", type=int, help="number of a tracked run")
    command(explain).add_argument("--models", nargs="+", choices=MODELS)
    command(fit_shared).add_argument("model", choices=MODELS)
    for run in (tune_shared, explain_shared):
        command(run).add_argument("models", nargs="+", choices=MODELS)
    for run in (ingest, daily):
        command(run).add_argument(
            "--end", type=date.fromisoformat, help="last day to ingest"
        )
    command(monitor).add_argument("--fail-on-alert", action="store_true")
    retrain_options = command(retrain)
    retrain_options.add_argument(
        "--force", action="store_true", help="also retrain unchanged series"
    )
    retrain_options.add_argument("--no-ingest", dest="ingest", action="store_false")
    retrain_options.add_argument("--no-explain", dest="explain", action="store_false")
    command(reproduce).add_argument("landing")
    stream_options = command(stream)
    stream_options.add_argument(
        "job", choices=["quotes", "days", "features", "requests", "drift", "traffic"]
    )
    stream_options.add_argument("inbox")
    stream_options.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    settings = COMPACT_SEARCH_SETTINGS if options.compact_search else DEFAULT_SETTINGS
    if options.settings:
        settings = settings.changed(
            json.loads(options.settings.read_text(encoding="utf-8"))
        )
    try:
        options.run(
            Workspace(build_session(), options.data, options.work), settings, options
        )
    except (ContractError, monitoring.DriftAlert) as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0
