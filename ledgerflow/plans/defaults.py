"""Default report parameters used when a caller gives none.

Reports never read the wall clock: the reporting instant is always an
argument, and these are the values used when it is left out.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

AS_OF = dt.datetime(2026, 1, 8, 12, 0, 0, tzinfo=UTC)   # reporting instant
AS_OF_DATE = AS_OF.date()                                # reporting date for aging and overdue tests
FISCAL_YEAR = 2025
CLOSE_PERIOD = 12
FISCAL_YEARS = (2023, 2024, 2025)
FORECAST_DATE = dt.date(2026, 1, 1)                      # first day of forecasts and of outstanding days
QUALITY_AS_OF = dt.datetime(2026, 1, 9, tzinfo=UTC)      # scoring instant of the quality report
