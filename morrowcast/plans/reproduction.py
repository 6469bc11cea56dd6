"""End-to-end pipeline from landed files to model explanations that reruns only stale stages.

Each stage writes to a directory named after the hash of its dependencies: upstream results, its settings and the code
version. A completion marker is written to that directory last. Stages with a marker are skipped, which also lets an
interrupted run resume. A stage that reruns and produces the same result does not invalidate the stages downstream
of it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, substring_index

from morrowcast.columns import SERIES_COL
from morrowcast.operators.checksums import build_manifest
from morrowcast.operators.fingerprints import fingerprints, table_fingerprint
from morrowcast.plans import dataset, explanation, landing, reporting, training
from morrowcast.runtime import run_concurrently
from morrowcast.settings import DEFAULT_SETTINGS, Settings
from morrowcast.sources.deliveries import scan_files
from morrowcast.sources.folders import Folder
from morrowcast.sources.raw_files import with_checksums
from morrowcast.sources.tables import EVENT_FIELDS
from morrowcast.sources.workspace import Workspace

_COMPLETION_MARKER = "done.json"


@dataclass(frozen=True)
class Stage:
    """A completed stage's output workspace, row count and fingerprint, and whether it ran or was skipped."""

    name: str
    workspace: Workspace
    ran: bool
    n_rows: int
    fingerprint: str


def _run_stage(
    workspace: Workspace, stage_fn: Callable[[Workspace], DataFrame], *dependencies: str
) -> Stage:
    """Run ``stage_fn``, which returns the stage's main output, unless it has already completed for these dependencies."""
    name = stage_fn.__name__
    stage_workspace = workspace.within(
        f"stages/{name}/{hashlib.sha256(' '.join(dependencies).encode()).hexdigest()[:20]}"
    )
    folder = Folder(workspace.spark, stage_workspace.work_dir)
    needs_run = not folder.count(_COMPLETION_MARKER)
    if needs_run:
        folder.create(
            _COMPLETION_MARKER,
            json.dumps(
                fingerprints(stage_fn(stage_workspace), []).first().asDict()
            ).encode(),
        )
    return Stage(
        name, stage_workspace, needs_run, **json.loads(folder.read(_COMPLETION_MARKER))
    )


def _get_file_digests(workspace: Workspace, folder: str) -> DataFrame:
    files = with_checksums(scan_files(workspace.spark, folder))
    return files.select(
        SERIES_COL, substring_index("path", "/", -1).alias("name"), "sha256"
    )


def _to_raw_tables(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Convert the loaded files to the price and event table schemas. IDs follow the record order within each file."""
    record_id = expr(f"shiftleft({SERIES_COL}, 24) + record_no")
    events = (
        workspace.table("loaded/events")
        .read()
        .withColumnsRenamed({f"geo_{name}": name for name in EVENT_FIELDS})
    )
    prices = workspace.table("loaded/prices").read()
    return prices.withColumn("row_id", record_id), events.withColumn(
        "event_id", record_id
    )


def reproduce(
    workspace: Workspace, landing_folder: str, settings: Settings = DEFAULT_SETTINGS
) -> list[Stage]:
    """Run any stale land, validate, featurize, train, report and explain stages for the files in ``landing_folder``.

    Only series that pass validation continue downstream; the featurize stage lists the rest in ``held_back.json``.
    """

    def land(stage_workspace: Workspace) -> DataFrame:
        landing.land(workspace, landing_folder, stage_workspace.path("raw"))
        return _get_file_digests(stage_workspace, stage_workspace.path("raw"))

    def validate(stage_workspace: Workspace) -> DataFrame:
        raw_dir = landed.workspace.path("raw")
        run_concurrently(
            stage_workspace.spark,
            lambda: landing.load_prices(stage_workspace, raw_dir),
            lambda: landing.load_events(stage_workspace, raw_dir),
        )
        return dataset.validate(
            stage_workspace, *_to_raw_tables(stage_workspace), settings, strict=False
        )

    def featurize(stage_workspace: Workspace) -> DataFrame:
        validation_df = validated.workspace.table("validation.json").read()
        stage_workspace.table("held_back.json").replace(
            validation_df.filter("NOT passed").select(SERIES_COL, "failed_checks")
        )
        valid_tables = (
            df.join(validation_df.filter("passed"), SERIES_COL, "left_semi")
            for df in _to_raw_tables(validated.workspace)
        )
        return dataset.featurize(stage_workspace, *valid_tables)

    def train(stage_workspace: Workspace) -> DataFrame:
        return training.train(
            stage_workspace,
            dataset.read_unvalidated_features(featurized.workspace),
            settings,
        ).predictions

    def report(stage_workspace: Workspace) -> DataFrame:
        return reporting.report(
            stage_workspace,
            training.Trained.read(trained.workspace).predictions,
            settings,
        )

    def explain(stage_workspace: Workspace) -> DataFrame:
        tuned_params = training.Trained.read(trained.workspace).metrics
        return explanation.explain(
            stage_workspace,
            dataset.read_unvalidated_features(featurized.workspace),
            settings,
            tuned_params,
        )

    input_fingerprints = run_concurrently(
        workspace.spark,
        lambda: table_fingerprint(_get_file_digests(workspace, landing_folder)),
        lambda: table_fingerprint(build_manifest(workspace.source("series_config"))),
    )
    training_digest = settings.digest(
        "seed", "validation", "preprocessing", "models", "tuning"
    )
    curve_percents = str(settings.evaluation.curve_percents)
    report_digest = settings.digest("seed", "evaluation", "backtest")
    landed = _run_stage(workspace, land, *input_fingerprints, settings.digest())
    validated = _run_stage(
        workspace, validate, landed.fingerprint, settings.digest("coverage")
    )
    featurized = _run_stage(
        workspace,
        featurize,
        landed.fingerprint,
        validated.fingerprint,
        settings.digest(),
    )
    trained = _run_stage(
        workspace, train, featurized.fingerprint, training_digest, curve_percents
    )
    reported = _run_stage(workspace, report, trained.fingerprint, report_digest)
    explained = _run_stage(
        workspace,
        explain,
        featurized.fingerprint,
        training_digest,
        settings.digest("explanation"),
    )
    return [landed, validated, featurized, trained, reported, explained]
