"""Plain SQL statements of what the deterministic results contain.

Each ``.sql`` file beside an operator module states one result in the plain
join-and-group form over tables registered under their own names.  The tests
run them in DuckDB and compare them with the Spark operators, which take the
shorter shuffle-aware route to the same rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def oracle_sql() -> dict[str, str]:
    """Map result name to its SQL, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
