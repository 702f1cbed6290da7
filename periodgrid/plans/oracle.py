"""Reference SQL of the jobs, as DuckDB statements over the input tables
registered as views under their names. Each file ``<job>.sql`` beside a job's
module states what the job of that name returns for the default run. Jobs on the snapshot share its named subqueries,
which ``snapshot_parts.sql`` holds; their files begin with :data:`CONTINUES` and go on from there."""

from __future__ import annotations

from importlib import resources

#: Jobs that return what another job returns.
SAME_RESULT = {
    "snapshot_publish": "financial_snapshot",
    "snapshot_csv_export": "financial_snapshot",
    "snapshot_incremental_refresh": "financial_snapshot",
    "daily_fact_incremental_merge": "daily_fact_full",
    "daily_fact_by_bucket": "daily_fact_full",
    "journal_stream_daily_revenue": "daily_revenue",
    "case_stream_daily_volume": "daily_volume",
}
_PACKAGES = ("periodgrid.plans",)

#: First line of a file that continues the shared subqueries.
CONTINUES = "-- continues snapshot_parts.sql\n"


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every ``.sql`` file of the batch jobs, and for the jobs that return the same."""
    out = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    parts = out.pop("snapshot_parts")
    out = {job: parts + sql.removeprefix(CONTINUES) if sql.startswith(CONTINUES) else sql for job, sql in out.items()}
    return out | {job: out[other] for job, other in SAME_RESULT.items()}


ORACLE_SQL = reference_sql()
