"""Publishing the snapshot: validate, skip when empty, replace in full.

The snapshot is computed and written once. While its rows are written, Spark counts them and those that break a rule
of the contract, and only then are they committed. A failed rule raises
:class:`ContractViolation` and leaves the target as it was; an empty snapshot
leaves it as it was and reports that nothing was written; otherwise the rows
replace the target in one commit.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation

from periodgrid.operators.audits import CONTRACT_RULES, columns_rule, contract_aggregates
from periodgrid.schemas import SNAPSHOT
from periodgrid.sinks.folder_table import FolderTable

log = logging.getLogger(__name__)


class ContractViolation(ValueError):
    """The snapshot breaks a rule of the reporting table's contract."""


@dataclass
class PublishReport:
    target: str
    rows_written: int
    written: bool
    violations: dict[str, int]
    input_rows: dict[str, int] = field(default_factory=dict)


class _EmptySnapshot(Exception):
    """There are no rows to publish."""


def _violations(snapshot: DataFrame, counts: dict[str, int]) -> dict[str, int]:
    return {"columns": columns_rule(snapshot)} | {rule: int(counts[rule]) for rule in CONTRACT_RULES[1:]}


def _refuse(violations: dict[str, int]) -> None:
    if failed := {rule: n for rule, n in violations.items() if n}:
        raise ContractViolation(f"snapshot breaks the reporting contract: {failed}")


def check_contract(snapshot: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and violations per rule, from one aggregation."""
    counts = snapshot.agg(*contract_aggregates(snapshot)).first().asDict()
    return int(counts["rows"]), _violations(snapshot, counts)


def publish_snapshot(
    snapshot: DataFrame,
    target: FolderTable,
    input_rows: dict[str, int] | None = None,
    partition_by: list[str] | None = None,
) -> PublishReport:
    """Validate ``snapshot`` and replace the rows of ``target`` with it.

    The target is created with the 24 declared columns when absent.
    ``input_rows`` (rows per input, e.g. from the load audit) is carried into
    the report.
    """
    for name, n in (input_rows or {}).items():
        log.log(logging.INFO if n else logging.WARNING, "input %s has %d rows", name, n)
    counts = Observation()

    def accept() -> int:
        _refuse(_violations(snapshot, counts.get))
        if not counts.get["rows"]:
            raise _EmptySnapshot
        return int(counts.get["rows"])

    inputs, expected = dict(input_rows or {}), target.latest()
    try:
        _refuse({"columns": columns_rule(snapshot)})
        rows = target.replace_if(snapshot.observe(counts, *contract_aggregates(snapshot)), accept, partition_by).rows
    except (ContractViolation, _EmptySnapshot) as refused:
        if expected is None:
            # Nothing was written, but the target exists afterwards.
            target.create_if_absent(SNAPSHOT)
        if isinstance(refused, ContractViolation):
            raise
        log.warning("snapshot is empty; %s keeps its rows and nothing was written", target.path)
        return PublishReport(target.path, 0, False, _violations(snapshot, counts.get), inputs)
    log.info("published %d rows x %d columns to %s", rows, len(snapshot.columns), target.path)
    return PublishReport(target.path, rows, True, _violations(snapshot, counts.get), inputs)
