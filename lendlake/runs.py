"""Multi-stage pipeline runs with retry and resume support.

Stages exchange data only through the workspace. Each attempt overwrites all of its stage's outputs,
and a stage starts only after the journal marks the previous one as finished. Partial output from a
failed attempt is therefore never read, and retries never duplicate data.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from lendlake.operators.joins import union_all
from lendlake.session import map_concurrently
from lendlake.sources.files import Journal
from lendlake.sources.scratch import create_small_dataframe
from lendlake.sources.workspace import Workspace

log = logging.getLogger(__name__)

MAX_RETRIES = 2


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: `run` overwrites its outputs, and `outputs` reads them from storage."""

    name: str
    run: Callable[[], object]
    outputs: Callable[[], Sequence[DataFrame]]


class StageFailed(RuntimeError):
    """Raised when a stage exhausts its retries. The run can be resumed once the cause is fixed."""


@dataclass
class RunProgress:
    """Progress of the workspace's latest run, across its initial start and any resumes."""

    settings: dict[str, Any] | None = None
    source: str | None = None
    starts: int = 0
    attempts: Counter[str] = field(default_factory=Counter)
    finished_in_start: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, workspace: Workspace) -> RunProgress:
        records = []
        for record in reversed(_journal(workspace)):
            records.append(record)
            if record["event"] == "began":
                break
        progress = cls(settings=records[-1]["settings"] if records else None)
        for record in reversed(records):
            if record["event"] in ("began", "resumed"):
                progress.starts += 1
                progress.source = record.get("source")
            elif record["event"] == "attempted":
                progress.attempts[record["stage"]] += 1
            elif record["event"] == "finished":
                progress.finished_in_start[record["stage"]] = progress.starts
        return progress


def _journal(workspace: Workspace) -> Journal:
    return Journal(workspace.spark, workspace.path("journals", "stages"))


def run_stages(
    stages: Sequence[Stage],
    workspace: Workspace,
    settings: Any,
    *,
    source: str | None = None,
    resume: bool = False,
    retries: int = MAX_RETRIES,
) -> None:
    """Run the stages in order, retrying each up to `retries` times before raising `StageFailed`.

    With `resume`, continue the workspace's latest run after its last finished stage. Resuming
    raises `ValueError` if `settings` (a dataclass of plain values) has changed, or if `source` (a
    fingerprint of the input) has changed since a stage finished.
    """
    progress = RunProgress.read(workspace) if resume else RunProgress()
    if progress.starts and progress.settings != asdict(settings):
        raise ValueError(
            f"The run to be resumed had other settings: {progress.settings}"
        )
    if progress.finished_in_start and progress.source != source:
        raise ValueError(
            "The run to be resumed had another export or input, or it has changed."
        )
    journal = _journal(workspace)
    start_event = "resumed" if progress.starts else "began"
    journal.append(
        {"event": start_event, "settings": asdict(settings), "source": source}
    )

    for stage in stages:
        if stage.name not in progress.finished_in_start:
            _run_with_retries(stage, journal, retries)


def _run_with_retries(stage: Stage, journal: Journal, retries: int) -> None:
    for retries_left in range(retries, -1, -1):
        journal.append({"event": "attempted", "stage": stage.name})
        try:
            stage.run()
        except Exception as error:
            journal.append(
                {"event": "failed", "stage": stage.name, "error": repr(error)}
            )
            if not retries_left:
                raise StageFailed(
                    f"Stage {stage.name} failed {retries + 1} times"
                ) from error
            log.warning("Stage %s failed and is tried again: %s", stage.name, error)
        else:
            journal.append({"event": "finished", "stage": stage.name})
            return


def build_stage_report(stages: Sequence[Stage], workspace: Workspace) -> DataFrame:
    """Report each stage's attempt count, the run start it finished in, and its output row count."""
    progress = RunProgress.read(workspace)

    def summarize_stage(stage_no: int) -> tuple:
        stage, row_count = stages[stage_no - 1], None
        if finished_in_start := progress.finished_in_start.get(stage.name):
            row_count = union_all(
                output_df.select() for output_df in stage.outputs()
            ).count()
        return (
            stage_no,
            stage.name,
            progress.attempts[stage.name],
            finished_in_start,
            row_count,
        )

    return create_small_dataframe(
        workspace.spark,
        map_concurrently(workspace.spark, summarize_stage, range(1, len(stages) + 1)),
        "stage_no int, stage string, attempts int, finished_in_start int, output_rows bigint",
    )
