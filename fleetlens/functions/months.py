"""Month naming of the wide history columns: ``jun13`` is June 2013."""

from __future__ import annotations

import re

# Three-letter lower-case month abbreviations used in the wide column names, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

MILES_COLUMN = re.compile(r"^(" + "|".join(MONTH_ABBREVIATIONS) + r")(\d{2})_miles$")


def month_column_prefix(year: int, month: int) -> str:
    """``(2013, 6)`` -> ``jun13``."""
    return f"{MONTH_ABBREVIATIONS[month - 1]}{year % 100:02d}"


def months_between(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Every (year, month) from first to last inclusive, oldest first."""
    out = []
    year, month = first
    while (year, month) <= last:
        out.append((year, month))
        month += 1
        if month == 13:
            year, month = year + 1, 1
    return out


def month_pairs(columns: list[str]) -> list[tuple[str, str, str]]:
    """Find the month column pairs of a wide table.

    Returns ``(year_month, miles_column, gas_column)`` in column order for every
    ``<mon><yy>_miles`` column that has a ``<mon><yy>_gas`` partner; ``yy`` means 20yy.
    """
    present = set(columns)
    pairs = []
    for name in columns:
        match = MILES_COLUMN.match(name)
        if not match:
            continue
        prefix = name[: -len("_miles")]
        gas = f"{prefix}_gas"
        if gas not in present:
            continue
        month = MONTH_ABBREVIATIONS.index(match.group(1)) + 1
        year = 2000 + int(match.group(2))
        pairs.append((f"{year:04d}-{month:02d}", name, gas))
    return pairs
