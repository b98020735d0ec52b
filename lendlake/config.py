"""Build parameters shared by every job.

One frozen object carries the reporting date, the source time zone, the money
tolerance and the calendar window, so that every table of a build agrees on them.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from dataclasses import dataclass


@dataclass(frozen=True)
class WarehouseConfig:
    """Parameters of one warehouse build.

    as_of_date: the reporting date; snapshots stop here and lateness is measured to it.
    source_utc_offset_hours: fixed offset of the naive local timestamps (no daylight saving).
    amount_tolerance: money differences up to this many currency units count as equal.
    calendar_start / calendar_end: the calendar window, both inclusive; snapshot days
        outside it are not produced.
    """

    as_of_date: dt.date = dt.date(2026, 8, 21)
    source_utc_offset_hours: int = 7
    amount_tolerance: float = 1.0
    calendar_start: dt.date = dt.date(2024, 1, 1)
    calendar_end: dt.date = dt.date(2027, 12, 31)
    # Days a first installment may stay unpaid before it counts as a first-payment default.
    fpd_grace_days: int = 30
    # Observation window, in days since disbursement, of the early-delinquency vintage measures.
    vintage_window_days: int = 90

    @property
    def tolerance(self) -> Decimal:
        """amount_tolerance for exact comparisons of money."""
        return Decimal(str(self.amount_tolerance))


DEFAULT_CONFIG = WarehouseConfig()
