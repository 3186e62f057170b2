"""Shared job steps: ingesting parsed text and logging prediction accuracy."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from vectormill import storage
from vectormill.frames import persisted, scratch_tables, store
from vectormill.operators.evaluation import accuracy_metrics
from vectormill.sources.parsing import LineCounts, ParsedLines

log = logging.getLogger(__name__)

IN_TRAIN_FOLDER = "folder = 'train'"


class Score(NamedTuple):
    correct: int
    total: int
    accuracy: float | None


@contextmanager
def intake(
    parsed: ParsedLines,
    output_dir: str,
    train_condition: str = "true",
    strict: bool = False,
    cache: bool = True,
) -> Iterator[tuple[ParsedLines, LineCounts]]:
    """Materialize the parsed lines to avoid reparsing, and yield them with their counts.

    `output_dir` must not exist yet. Malformed lines are written to `output_dir/quarantine`; in
    `strict` mode they fail the job before any output is written. Jobs that cache their own
    training data should pass `cache=False` to use a scratch table instead.
    """
    spark = parsed.rows.sparkSession
    storage.require_absent(spark, output_dir)
    if strict and not parsed.opens_well():
        # Validation is certain to fail, so count all malformed lines without materializing rows.
        parsed.require_well_formed()
    with ExitStack() as stack:
        if cache:
            stack.enter_context(persisted(parsed.rows))
        else:
            parsed = replace(
                parsed, rows=stack.enter_context(scratch_tables(spark))(parsed.rows)
            )
        if strict:
            parsed.require_well_formed()
        yield parsed, parsed.quarantine(f"{output_dir}/quarantine", train_condition)


def store_and_score(predictions: DataFrame, path: str) -> tuple[DataFrame, Score]:
    """Write predictions to a table, computing and logging their accuracy in the same scan."""
    observation = Observation()
    stored = store(predictions.observe(observation, *accuracy_metrics()), path)
    score = Score(**observation.get)
    log.info("correct: %d, total: %d, accuracy: %s", *score)
    return stored, score
