"""Small made-up feeds built in the tests (all values invented)."""

from __future__ import annotations

LEGACY_HEADER = ["Code", "CentralTime", "Speed", "Average", "Reference", "Travel", "Score", "C-Value"]


def clock(minute: int, day: str = "2018-10-01", suffix: str = "-05:00") -> str:
    return f"{day}T{minute // 60:02d}:{minute % 60:02d}:00{suffix}"


def golden_day_rows(day: str = "2018-10-01") -> list[list]:
    """One day of legacy-dialect readings on segments 101-104 and an unmapped 999."""
    rows = []

    def add(code, minutes, score, speed, travel, cvalue):
        for m in minutes:
            rows.append([code, clock(m, day), speed, 50.0, 60.0, travel, score, cvalue])

    add(101, [420], 30, 30.0, 2.0, 80.0)
    add(101, [421], 30, 30.0, 2.0, 90.0)
    add(101, [422], 30, 0.0, None, 0.0)
    add(101, [423], 30, 20.0, 3.0, 100.0)
    add(101, [424], 20, 30.0, 2.0, None)
    add(101, [425], 20, 60.0, 1.0, None)
    add(101, [426], 10, 60.0, 1.0, None)
    add(102, range(420, 426), 30, 60.0, 1.0, 100.0)
    add(103, [420], 10, 30.0, 2.0, None)
    add(103, range(421, 426), 10, 60.0, 1.0, None)
    add(104, range(420, 425), 30, 30.0, 2.0, 100.0)
    add(999, range(420, 426), 30, 30.0, 2.0, 100.0)
    return rows


def golden_segments() -> list[tuple]:
    return [(s, 1.0) for s in (101, 102, 103, 104, 105)]
