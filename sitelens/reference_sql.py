"""DuckDB SQL stating what some queries return, over the input tables
registered as views under their own names.

Each statement lives in a ``.sql`` file named after its query, beside the
module that computes it.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.rglob("*.sql"))}
