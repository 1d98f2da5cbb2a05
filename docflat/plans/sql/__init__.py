"""Reference SQL, in DuckDB's dialect, for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes, over views named like the stored tables, what the job of the
same name returns.  The tests run both and compare; the SQL shares no logic with the jobs.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose result is stated by another job's SQL.
_SAME_AS = {"policy_extract_incremental": "policy_json_extract_all"}


def reference_sql() -> dict[str, str]:
    """Job name → DuckDB SQL text."""
    found = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    for name, other in _SAME_AS.items():
        if other in found:
            found[name] = found[other]
    return dict(sorted(found.items()))
