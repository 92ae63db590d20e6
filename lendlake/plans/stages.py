"""End-to-end pipeline from the raw export to model scores, in four resumable stages."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators.encoding import NullPolicy
from lendlake.plans.loading import load_tables
from lendlake.plans.model_frame import SPLIT_SEED, ModelFrame
from lendlake.plans.model_grid import SCORE_TABLE, score_training_sets
from lendlake.plans.predictions import MODEL_SEED
from lendlake.plans.reports import (
    DEFAULT_YEAR,
    REPORT_NAMES,
    REPORTS,
    build_card_cube,
    write_reports,
)
from lendlake.plans.training_sets import RESAMPLING_SEED, SET_NAMES, TrainingSets
from lendlake.runs import Stage, run_stages
from lendlake.sources.bank import Bank
from lendlake.sources.export import (
    ExportSource,
    compute_export_fingerprint,
    open_export,
)
from lendlake.sources.schemas import TABLES
from lendlake.sources.workspace import Workspace


@dataclass(frozen=True)
class RunSettings:
    """Settings that, together with the input data, determine a run's results."""

    current_year: int = DEFAULT_YEAR
    resampling_seed: int = RESAMPLING_SEED
    split_seed: int = SPLIT_SEED
    model_seed: int = MODEL_SEED
    by_header: bool = False
    match_amounts: bool = True
    nulls: NullPolicy = "zero"


def build_bank_stages(
    source: ExportSource, workspace: Workspace, settings: RunSettings
) -> list[Stage]:
    """Build the load, features, reports and models stages, each reading stored upstream outputs.

    A retry rewrites all of its stage's outputs but reuses a fully materialized model frame or card
    cube to avoid repeating the joins. Rerunning the load stage or rebuilding the stages resets
    this cache.
    """
    spark = workspace.spark

    def read_bank() -> Bank:
        return Bank.from_workspace(workspace)

    @cache
    def get_model_frame() -> ModelFrame:
        return ModelFrame.build(spark, read_bank(), settings.match_amounts)

    @cache
    def get_card_cube() -> DataFrame:
        return build_card_cube(read_bank(), settings.current_year)

    def load_export() -> None:
        get_model_frame.cache_clear()
        get_card_cube.cache_clear()
        load_tables(open_export(spark, source), workspace, by_header=settings.by_header)

    def write_training_sets() -> None:
        TrainingSets.write(
            get_model_frame(), workspace, settings.resampling_seed, nulls=settings.nulls
        )

    return [
        Stage("load", load_export, lambda: list(map(read_bank().table, TABLES))),
        Stage(
            "features",
            write_training_sets,
            lambda: list(map(TrainingSets.open(workspace).read_flat, SET_NAMES)),
        ),
        Stage(
            "reports",
            lambda: write_reports(
                read_bank(), workspace, settings.current_year, get_card_cube()
            ),
            lambda: [
                workspace.read_csv(REPORTS, name, multiLine=True)
                for name in REPORT_NAMES
            ],
        ),
        Stage(
            "models",
            lambda: score_training_sets(
                workspace, settings.split_seed, settings.model_seed
            ),
            lambda: [workspace.read_table(SCORE_TABLE)],
        ),
    ]


def run_all_stages(
    spark: SparkSession,
    source: ExportSource,
    output_dir: str | None = None,
    current_year: int = DEFAULT_YEAR,
    resampling_seed: int = RESAMPLING_SEED,
    split_seed: int = SPLIT_SEED,
    model_seed: int = MODEL_SEED,
    by_header: bool = False,
    resume: bool = False,
    match_amounts: bool = True,
    nulls: NullPolicy = "zero",
) -> DataFrame:
    """Run the full pipeline on the raw export and return the stored table of 28 model scores.

    Rerunning overwrites every output. With `resume`, an interrupted run skips completed stages as
    long as the export is unchanged. `match_amounts` and `nulls` configure feature generation.
    `by_header` matches export columns by header name instead of position.
    """
    workspace = Workspace(spark, output_dir)
    settings = RunSettings(
        current_year,
        resampling_seed,
        split_seed,
        model_seed,
        by_header,
        match_amounts,
        nulls,
    )
    stages = build_bank_stages(source, workspace, settings)
    run_stages(
        stages,
        workspace,
        settings,
        source=compute_export_fingerprint(spark, source),
        resume=resume,
    )
    return workspace.read_table(SCORE_TABLE)
