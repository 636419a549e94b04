"""Default job settings. Each can be overridden per run."""

from datetime import UTC, datetime

# Number of records in a full feed page, and the delay that the feed service expects between requests.
PAGE_SIZE = 100
POLL_SECONDS = 10.0

# A trade is a whale trade above this quantile of its market's trade values.
WHALE_QUANTILE = 0.9

# A position is a whale position above this percentage of its market's volume.
WHALE_SHARE_PERCENT = 1.0
STRICT_WHALE_SHARE_PERCENT = 10.0

# Time range for reports on stored trades, both ends inclusive.
REPORT_START = datetime(2025, 2, 1, tzinfo=UTC)
REPORT_END = datetime(2025, 3, 15, tzinfo=UTC)

# Time range for post-load reports, both ends inclusive.
LOAD_REPORT_START = datetime(2025, 3, 25, tzinfo=UTC)
LOAD_REPORT_END = datetime(2025, 4, 15, tzinfo=UTC)

# Timestamp that a load sets on the rows it updates. It is fixed so that library calls are reproducible.
# Pass None to use the current time instead, as the CLI does.
RUN_TIME = datetime(2025, 4, 16, tzinfo=UTC)

# Train/test split for the insider model: verdicts before this time are training data, later ones are test data.
REVIEW_CUTOFF = datetime(2025, 4, 11, tzinfo=UTC)
