"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<job>.sql`` file reads the tables as views named after them
(``raw_prices``, ``technical_indicators``, ...).
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Every reference statement, by job name."""
    return {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}
