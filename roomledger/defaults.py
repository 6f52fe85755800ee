"""Default report parameters.

Reports never read the system clock. The current time is always passed as an argument, so reruns are reproducible.
"""

from datetime import date, datetime

AS_OF = datetime(2019, 11, 15, 11, 38, 58, 380000)

VACANCY_WINDOW_START = datetime(2016, 11, 11)
EXPIRY_WINDOW_START = datetime(2017, 7, 27, 11, 3, 4, 137000)

# Date range of the full business years covered by multi-year summaries.
SUMMARY_FIRST_DAY = date(2017, 1, 1)
SUMMARY_LAST_DAY = date(2019, 12, 31)
