"""Reference SQL for reports whose result plain SQL can state, kept as `<report>.sql` files beside
the report's code. The SQL is written for DuckDB over the raw tables (one view per table) and
repeats the clean-up rules itself, so it checks the Spark plans independently.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("innledger.operators", "innledger.plans", "innledger.sources", "innledger.streaming")


def _load() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for f in sorted(resources.files(pkg).iterdir(), key=lambda p: p.name):
            if f.name.endswith(".sql"):
                out[f.name[: -len(".sql")]] = f.read_text()
    return out


REFERENCE_SQL: dict[str, str] = _load()
