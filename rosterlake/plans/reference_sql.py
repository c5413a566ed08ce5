"""Reference SQL (DuckDB dialect) stating what selected jobs return.

Each ``<name>.sql`` file beside the job modules computes one job's result
directly from its definition, over views named after the input tables.
Bodies that read the canonical roster refer to a relation ``roster``; the
loader supplies it from ``roster_ingest.sql``.  Tests run the SQL in DuckDB
and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Relations that bodies may use without defining them, and the file that defines each.
_SHARED = {
    "cleaned_lines": "cleaned_lines",
    "history": "employee_history",
    "roster": "roster_ingest",
    "labelled": "labelled_scores",
    "series": "monthly_workforce",
    "cohort": "attrition_cohort",
    "split_cohort": "train_test_split",
}

# Files that state no job's result but a relation of others.
_PARTS = {"cleaned_lines"}


def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """Complete SQL for job ``name``, with shared relations prepended as CTEs."""
    body = _strip_comments(_body(name))
    needed: list[str] = []

    def visit(sql: str, own: str) -> None:
        for relation, source in _SHARED.items():
            if source != own and relation not in needed and _uses(sql, relation):
                visit(_strip_comments(_body(source)), source)
                needed.append(relation)

    visit(body, name)
    if not needed:
        return body
    ctes = ",\n".join(f"{rel} AS (\n{_strip_comments(_body(_SHARED[rel]))}\n)" for rel in needed)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _uses(sql: str, relation: str) -> bool:
    import re

    return re.search(rf"\b(FROM|JOIN)\s+{relation}\b", sql, flags=re.IGNORECASE) is not None


def available() -> list[str]:
    """Names of jobs that have reference SQL."""
    return sorted({p.stem for p in _HERE.glob("*.sql")} - _PARTS)
