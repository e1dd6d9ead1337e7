"""Reporting parameters shared by the staging, mart and profiling steps."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    """Run parameters.

    start_date      first report day kept in staged insights and audience tables
    exclude_tests   drop facts whose campaign or ad name looks like a test
    min_spend       minimum (account-currency) spend of a staged row
    min_impressions minimum impressions of a staged row or audience row
    loaded_at       load stamp written to ``_loaded_at``; ``None`` means the clock
    frequency_tolerance  allowed gap between reported and recomputed frequency
                    (0 keeps the exact comparison)
    test_words      words that mark a test campaign or ad (substring match)
    broadcast_rate_rows  the per-currency, per-day rate grid is broadcast only up to this row count
    """

    start_date: dt.date = dt.date(2024, 1, 1)
    exclude_tests: bool = True
    min_spend: float = 0.0
    min_impressions: int = 1
    loaded_at: dt.datetime | None = None
    frequency_tolerance: float = 0.0
    test_words: tuple[str, ...] = field(default=("test", "demo", "sample", "trial"))
    broadcast_rate_rows: int = 2_000_000


DEFAULT = Settings()
