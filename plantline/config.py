"""Run parameters shared by every job: run id, run time and thresholds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

DEFAULT_AS_OF = "2026-09-01 00:00:00"
DEFAULT_RUN_ID = "run_1"
# Load-time cut used to build the "earlier" state of incremental and replay jobs.
DEFAULT_CUTOFF = "2026-08-01 00:00:00"


@dataclass(frozen=True)
class Thresholds:
    """OEE thresholds of the cadence rules, in percent."""

    trs_min_warning: float = 80
    trs_max_info: float = 100
    qualite_min_warning: float = 95


def _text(value: str | dt.datetime) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(value)


@dataclass(frozen=True)
class RunConfig:
    """Identity and clock of one run.

    No job reads the wall clock: ``as_of`` is the run's "now", used for the
    future-date rule and as the load, validation and quarantine time.
    """

    run_id: str = DEFAULT_RUN_ID
    as_of: str = DEFAULT_AS_OF
    thresholds: Thresholds = field(default_factory=Thresholds)

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", _text(self.as_of))

    def at(self, as_of: str | dt.datetime, run_id: str | None = None) -> "RunConfig":
        return replace(self, as_of=_text(as_of), run_id=run_id or self.run_id)
