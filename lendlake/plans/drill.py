"""Fault injection to test end-to-end pipeline recovery on a cluster before a real failure."""

from __future__ import annotations

import itertools
from dataclasses import replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lendlake.plans.stages import RunSettings, build_bank_stages
from lendlake.runs import (
    RunProgress,
    Stage,
    StageFailed,
    run_stages,
    build_stage_report,
)
from lendlake.sources.export import ExportSource, compute_export_fingerprint
from lendlake.sources.workspace import Workspace


class InjectedFault(RuntimeError):
    """Raised by the recovery drill to simulate a failure."""


class _FaultInjectingWorkspace(Workspace):
    """A workspace that can fail after an attempt's first write, leaving partial stage output."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace.spark, workspace.root)
        self.begin_attempt(fails=False)

    def begin_attempt(self, fails: bool) -> None:
        self._fails, self._earlier_writes = fails, itertools.count()

    def _replace(self, kind: str, name: str, writer: DataFrameWriter) -> None:
        if not self._fails or not next(self._earlier_writes):
            super()._replace(kind, name, writer)
        if self._fails:
            raise InjectedFault(f"Drill at {kind}/{name}")


def run_recovery_drill(
    spark: SparkSession,
    source: ExportSource,
    output_dir: str | None = None,
    load_faults: int = 0,
    feature_faults: int = 0,
    report_faults: int = 0,
    model_faults: int = 0,
) -> DataFrame:
    """Inject faults into each stage's first attempts, resume to completion and return a report.

    Runs the real pipeline to show that retries and restarts work on a given cluster and file
    system and produce the same rows as a fault-free run. Non-injected failures are re-raised.
    """
    workspace = Workspace(spark, output_dir)
    settings = RunSettings()
    faults = load_faults, feature_faults, report_faults, model_faults
    fingerprint = compute_export_fingerprint(spark, source)
    fault_injector = _FaultInjectingWorkspace(workspace)

    def inject_faults(stage: Stage, num_faults: int) -> Stage:
        def run() -> None:
            fault_injector.begin_attempt(
                fails=RunProgress.read(workspace).attempts[stage.name] <= num_faults
            )
            stage.run()

        return replace(stage, run=run)

    should_resume = False
    while True:
        # Rebuild the stages to simulate a process restart, where only workspace state survives.
        stages = list(
            map(
                inject_faults,
                build_bank_stages(source, fault_injector, settings),
                faults,
            )
        )
        try:
            run_stages(
                stages, workspace, settings, source=fingerprint, resume=should_resume
            )
            return build_stage_report(stages, workspace)
        except StageFailed as exc:
            if not isinstance(exc.__cause__, InjectedFault):
                raise
            should_resume = True
