"""Reference SQL kept beside the jobs it describes, for checking them with another engine.

Each statement reads the raw tables as views named payloads, locations,
hourly_variables and fetch_runs, and returns what the job of the same name
returns.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent

REFERENCE_SQL_FILES = {
    "dedupe_payloads": _ROOT / "sources" / "deduplicated_payloads.sql",
    "request_table": _ROOT / "sources" / "request_table.sql",
    "late_payloads": _ROOT / "operators" / "late_payloads.sql",
    "fetch_latency": _ROOT / "operators" / "fetch_latency.sql",
}


def reference_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in REFERENCE_SQL_FILES.items()}
