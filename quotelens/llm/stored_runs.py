"""Run corpus pipeline stages with persistent checkpoints so an interrupted run can resume.

Each stage attempt writes to a new directory and is valid only once marked as finished. The
directory name is prefixed with the upstream attempt's id, so results from different runs are never
mixed. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotelens.sources.folders import Folder
from quotelens.sources.sinks import write_parquet

log = logging.getLogger(__name__)

_FINISHED = "_FINISHED"
_INPUT_ID = "input"


@dataclass(frozen=True)
class StageResult:
    """A stage's output rows, their Parquet path, and whether an earlier checkpoint was reused."""

    name: str
    path: str
    rows: DataFrame
    is_reused: bool


def run_checkpointed_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]],
    work_dir: str,
) -> list[StageResult]:
    """Run the named stages in order, skipping those already checkpointed in ``work_dir``.

    Use a separate directory for each input and parameter set. To rerun a stage and everything
    downstream, rename the stage. Empty results are checkpointed like any other.
    """
    spark = docs.sparkSession
    upstream_id = _INPUT_ID
    results = []
    for name, transform in stages:
        stage_dir = Folder(spark, f"{work_dir}/{name}")
        finished_attempt = _find_finished_attempt(stage_dir, upstream_id)
        attempt = finished_attempt or f"{upstream_id}-{uuid.uuid4().hex}"
        path = f"{stage_dir.uri}/{attempt}"
        log.info(
            "stage %s: %s %s", name, "reusing" if finished_attempt else "writing", path
        )
        if not finished_attempt:
            write_parquet(transform(docs), path)
            Folder(spark, path).touch(_FINISHED)
        docs = spark.read.parquet(path)
        upstream_id = attempt.removeprefix(f"{upstream_id}-")
        results.append(StageResult(name, path, docs, is_reused=bool(finished_attempt)))
    return results


def _find_finished_attempt(stage_dir: Folder, upstream_id: str) -> str | None:
    attempts = (
        name for name in sorted(stage_dir.names()) if name.startswith(f"{upstream_id}-")
    )
    return next(
        (name for name in attempts if stage_dir.holds(f"{name}/{_FINISHED}")), None
    )
