"""Default query dates. No query result depends on the system clock, so every query is reproducible."""

from datetime import date, datetime, timezone

# The first day after the close of the 2025 trading year.
AS_OF = date(2026, 1, 1)

# The nightly run that loads the January 2026 files.
RUN_TIME = datetime(2026, 2, 1, 2, tzinfo=timezone.utc)
