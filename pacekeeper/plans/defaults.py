"""Default reporting calendar for the jobs.

No job reads the system clock, so runs are reproducible.
"""

from datetime import date, datetime, time

from pacekeeper.functions.dates import Period

REPORT_DATE = date(2024, 2, 15)

# Morning run schedule: the full report, the category report, then the analyst group report.
RUN_TIME = datetime.combine(REPORT_DATE, time(8))
CATEGORY_RUN_TIME = datetime.combine(REPORT_DATE, time(9))
GROUP_RUN_TIME = datetime.combine(REPORT_DATE, time(10))
CATEGORY = "Cardiology"

# Start of the next month, when campaigns paused during the report month are resumed.
MONTH_START = datetime(2024, 3, 1)

# Date range covered by the engagement log.
LOG_PERIOD = Period(date(2023, 11, 1), date(2024, 3, 31))
