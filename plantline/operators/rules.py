"""Row quality rules of the six bronze tables.

A rule is violated when its condition, a SQL boolean expression, is true.
A condition that compares a NULL is unknown, and unknown is not a violation,
so every condition is wrapped in ``coalesce(..., false)`` when evaluated.
Blank means NULL or empty after trimming spaces.  The family of a rule is
the second letter of its code: A structure, B time, C business, D
completeness.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantline.config import RunConfig, Thresholds

CRITICAL = "CRITICAL"
WARNING = "WARNING"
INFO = "INFO"

# Earliest plausible production start.
EARLIEST_START = "2020-01-01 00:00:00"


@dataclass(frozen=True)
class Rule:
    """A row rule: its condition is a SQL boolean expression over the row's columns.

    ``condition`` maps the run configuration (its time and thresholds) to the
    SQL text, so users can add rules as plain SQL predicates.
    """

    code: str
    severity: str
    description: str
    condition: Callable[[RunConfig], str]

    @property
    def family(self) -> str:
        return self.code[1]

    def sql(self, cfg: RunConfig) -> str:
        return f"coalesce(({self.condition(cfg)}), false)"

    def violated(self, cfg: RunConfig) -> Column:
        return F.expr(self.sql(cfg))


def _blank(name: str) -> Callable[[RunConfig], str]:
    return lambda cfg: f"{name} IS NULL OR trim({name}) = ''"


def _below(name: str, bound: float) -> Callable[[RunConfig], str]:
    return lambda cfg: f"{name} < {_num(bound)}"


def _above(name: str, bound: float) -> Callable[[RunConfig], str]:
    return lambda cfg: f"{name} > {_num(bound)}"


def _num(value: float) -> str:
    """An exact decimal literal, so thresholds compare without float error."""
    return f"{Decimal(str(value))}BD"


def _ts(value: str) -> str:
    return f"TIMESTAMP_NTZ '{value}'"


def _ends_before_start(cfg: RunConfig) -> str:
    return "date_fin < date_debut"


def _start_out_of_range(cfg: RunConfig) -> str:
    return f"date_debut < {_ts(EARLIEST_START)} OR date_debut > {_ts(cfg.as_of)} + INTERVAL 1 DAY"


def _overproduced(cfg: RunConfig) -> str:
    return "qte_prevue > 0 AND CAST(qte_produite AS BIGINT) > CAST(qte_prevue AS BIGINT) * 3"


def _t(cfg: RunConfig) -> Thresholds:
    return cfg.thresholds


REALISATIONS = [
    Rule("QA001", CRITICAL, "code_of is blank", _blank("code_of")),
    Rule("QA002", CRITICAL, "date_debut is missing", lambda cfg: "date_debut IS NULL"),
    Rule("QA003", CRITICAL, "planned quantity is negative", _below("qte_prevue", 0)),
    Rule("QA004", CRITICAL, "produced quantity is negative", _below("qte_produite", 0)),
    Rule("QB001", CRITICAL, "date_fin is before date_debut", _ends_before_start),
    Rule("QB003", WARNING, "date_debut before 2020 or more than a day after the run", _start_out_of_range),
    Rule("QC001", WARNING, "produced more than three times the planned quantity", _overproduced),
    Rule("QC002", CRITICAL, "scrap exceeds produced quantity", lambda cfg: "qte_rebut > qte_produite"),
    Rule("QD001", CRITICAL, "atelier is blank", _blank("atelier")),
    Rule("QD002", CRITICAL, "machine is blank", _blank("machine")),
    Rule("QD003", WARNING, "produit is blank", _blank("produit")),
]

ARRETS = [
    Rule("QA005", CRITICAL, "code_of is blank", _blank("code_of")),
    Rule("QA006", WARNING, "stoppage duration is negative", _below("duree_min", 0)),
    Rule("QB002", CRITICAL, "date_fin is before date_debut", _ends_before_start),
    Rule("QB005", WARNING, "date_debut is missing", lambda cfg: "date_debut IS NULL"),
    Rule("QC007", WARNING, "stoppage longer than 1440 minutes", _above("duree_min", 1440)),
    Rule("QD004", WARNING, "motif is blank", _blank("motif")),
    Rule("QD006", WARNING, "type_arret is blank", _blank("type_arret")),
]

REBUTS = [
    Rule("QA007", CRITICAL, "code_of is blank", _blank("code_of")),
    Rule("QA008", CRITICAL, "scrap quantity is zero or negative", lambda cfg: "quantite <= 0"),
    Rule("QD005", WARNING, "motif is blank", _blank("motif")),
    Rule("QD007", INFO, "composant_cible is blank", _blank("composant_cible")),
]

CADENCES = [
    Rule("QC003", CRITICAL, "OEE above 150%", _above("trs_pct", 150)),
    Rule("QC003B", CRITICAL, "OEE below 0%", _below("trs_pct", 0)),
    Rule(
        "QC003C",
        INFO,
        "OEE below the warning threshold",
        lambda cfg: f"trs_pct >= 0 AND trs_pct < {_num(_t(cfg).trs_min_warning)}",
    ),
    Rule(
        "QC003D",
        INFO,
        "OEE above the information threshold",
        lambda cfg: f"trs_pct > {_num(_t(cfg).trs_max_info)} AND trs_pct <= 150",
    ),
    Rule("QC004", CRITICAL, "availability above 150%", _above("disponibilite_pct", 150)),
    Rule(
        "QC004B",
        INFO,
        "availability below the warning threshold",
        lambda cfg: f"disponibilite_pct < {_num(_t(cfg).trs_min_warning)}",
    ),
    Rule("QC005", CRITICAL, "performance above 150%", _above("performance_pct", 150)),
    Rule(
        "QC005B",
        INFO,
        "performance below the warning threshold",
        lambda cfg: f"performance_pct < {_num(_t(cfg).trs_min_warning)}",
    ),
    Rule("QC006", CRITICAL, "quality above 150%", _above("qualite_pct", 150)),
    Rule(
        "QC006B",
        INFO,
        "quality below the warning threshold",
        lambda cfg: f"qualite_pct < {_num(_t(cfg).qualite_min_warning)}",
    ),
    Rule("QA009", CRITICAL, "code_of is blank", _blank("code_of")),
    Rule("QA010", WARNING, "produced quantity is negative", _below("qte_produite", 0)),
]

PROGRESSIONS = [
    Rule("QA011", CRITICAL, "code_of is blank", _blank("code_of")),
    Rule("QA012", WARNING, "produced quantity is negative", _below("qte_produite", 0)),
    Rule("QC008", WARNING, "running scrap exceeds running production", lambda cfg: "cumul_rebut > cumul_prod"),
]

CHANGEMENTS = [
    Rule("QB004", CRITICAL, "date_fin is before date_debut", _ends_before_start),
    Rule("QA013", WARNING, "machine is blank", _blank("machine")),
    Rule("QC009", WARNING, "changeover longer than 480 minutes", _above("duree_min", 480)),
]

RULE_SETS: dict[str, list[Rule]] = {
    "raw_excel_realisations": REALISATIONS,
    "raw_excel_arrets": ARRETS,
    "raw_excel_rebuts": REBUTS,
    "raw_excel_cadences": CADENCES,
    "raw_excel_progressions": PROGRESSIONS,
    "raw_excel_changements": CHANGEMENTS,
}


def rules_for(table: str) -> list[Rule]:
    return RULE_SETS[table]
