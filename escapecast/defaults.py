"""Default job arguments. No job uses the system clock to decide what to compute, so runs are reproducible."""

from datetime import date

RUN_DAY = date(2018, 6, 4)
LOOKBACK_YEARS = 3

# Full extracts cover the entire history; incremental refreshes cover changes since REFRESH_START.
HISTORY_START = date(2016, 1, 1)
REFRESH_START = date(2018, 1, 1)
HISTORY_END = date(2018, 5, 31)

# Defects submitted in or after this month (yyyyMM) are held out from training.
TEST_MONTH = "201706"
# Test month of the previous training run. Its tree models are extended using the months between the two cutoffs.
EARLIER_TEST_MONTH = "201609"

# Projects that carry no signal for matching a view to a cluster's models.
EXCLUDED_PROJECTS = ("ops.manuals", "ops.sandbox")

SEED = 42
