"""Which steps of a run are done, so that a stopped run goes on where it stopped."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import functions as F

from plantline.config import RunConfig
from plantline.sinks.store import Store

T = TypeVar("T")

STEPS = "run_steps"
SCHEMA = "dag_run_id string, as_of string, execution int, step string"
FINISHED = "finished"


class RunSteps:
    """The steps of one run, each recorded in the store once it is done.

    A run is known by its id and time.  If it stopped before ``finish``, the next
    execution leaves out what is done; a finished run starts anew.  Every step must
    bear being repeated, since a run may stop between a step and its record.
    Without a store nothing is recorded.
    """

    def __init__(self, store: Store | None = None, cfg: RunConfig | None = None):
        self.store, self.cfg, self.execution, self.done = store, cfg, 1, set()
        known = store and store.read_appended(STEPS, SCHEMA)
        if known:
            own = known.where((F.col("dag_run_id") == cfg.run_id) & (F.col("as_of") == cfg.as_of))
            last = own.groupBy("execution").agg(F.collect_set("step").alias("steps")).orderBy(F.desc("execution")).first()
            if last:
                stopped = FINISHED not in last["steps"]
                self.execution = last["execution"] + (not stopped)
                self.done = set(last["steps"]) if stopped else set()

    def run(self, step: str, action: Callable[[], T]) -> T | None:
        """Do ``action`` and record it; None if the step is done already."""
        if step in self.done:
            return None
        result = action()
        self._record(step)
        return result

    def finish(self) -> None:
        self._record(FINISHED)

    def _record(self, step: str) -> None:
        if self.store:
            entry = [(self.cfg.run_id, self.cfg.as_of, self.execution, step)]
            # A folder of its own for each entry: steps may end at the same time.
            self.store.append(f"{STEPS}/entry={uuid.uuid4().hex}", self.store.spark.createDataFrame(entry, SCHEMA).coalesce(1))
