"""Default business dates for jobs and reports that run on a data folder."""

from datetime import datetime

# Extraction time of the source tables in a data folder.
LOAD_TIME = datetime(2025, 5, 31, 20)

# As-of time for ages and current versions in reports: the midnight after LOAD_TIME.
REPORT_TIME = datetime(2025, 6, 1)
