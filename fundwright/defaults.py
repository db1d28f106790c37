"""Default parameters for the built-in queries. Every job accepts them as arguments."""

from datetime import UTC, date, datetime

# Month-end reporting date for the fund reports.
REPORT_DATE = date(2024, 12, 31)
# Start date for fund expense accruals.
FIRST_DAY = date(2023, 1, 1)
# Sales channel whose outgoing policy transfers are reported.
EXITED_CHANNEL = "Tied"
# Codes for the in-house manager on portfolios and on funds, respectively.
HOUSE_MANAGER = "HOUSE"
HOUSE_ASSET_MANAGER = "AM0"
# Next staged fund batch to load, and the high-water mark of the summary load.
NEXT_BATCH = "BATCH-01"
LAST_SUMMARY_LOAD = datetime(2024, 12, 1, tzinfo=UTC)

# End of the monitored week, and the time zone used for its daily files.
MONITOR_AS_OF = datetime(2024, 11, 1, tzinfo=UTC)
TIME_ZONE = "Europe/Berlin"
# High-water mark for incremental loads: earlier arrivals are already stored, the rest are merged.
LAST_MERGE = datetime(2024, 10, 29, tzinfo=UTC)
# Topic for outgoing events, and the run count above which they are throttled.
EVENT_TOPIC = "/topics/warehouse"
RUN_LIMIT = 12
