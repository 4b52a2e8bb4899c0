"""DuckDB reference queries for independently validating job results.

Each job's query is stored as ``sql/<job>.sql`` in the job's package. It references the dataset's tables by
name and may use the common table expressions (CTEs) in ``plans/sql/shared/``.
"""

from __future__ import annotations

from importlib.resources import files

_PACKAGES = ("changelake.plans", "changelake.streaming")
_SHARED_CTES = ("changes", "verdicts", "dumps", "csv_fields")


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a complete SQL statement that defines the shared CTEs."""
    cte_dir = files("changelake.plans") / "sql" / "shared"
    ctes = ",\n".join(
        (cte_dir / f"{name}.sql").read_text("utf-8") for name in _SHARED_CTES
    )
    return f"with\n{ctes}\nselect * from (\n{query}\n)"


def cross_check_statements() -> dict[str, str]:
    """Return the complete reference query for each job that has one, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text("utf-8"))
        for package in _PACKAGES
        for file in sorted(
            (files(package) / "sql").iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql")
    }
