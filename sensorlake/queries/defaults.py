"""Default timestamps for the named queries."""

from datetime import UTC, datetime

# The current time, for snapshots, dashboards and retention.
AS_OF = datetime(2025, 4, 5, 2, tzinfo=UTC)
# Models are trained on the hours before this cutoff and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 2, 23, tzinfo=UTC)
# Readings archived from this time on incrementally update an index store built from the earlier ones.
SECOND_LOAD_FROM = datetime(2025, 3, 25, tzinfo=UTC)
# Arrival times at which a topic replay stops and restarts the stream.
RESTART_TIMES = (
    datetime(2025, 4, 5, 2, 40, tzinfo=UTC),
    datetime(2025, 4, 5, 3, 20, tzinfo=UTC),
)
# Archive timestamps that split the readings into batches for the clock guard.
DELIVERY_CUTOFFS = (
    datetime(2025, 3, 13, tzinfo=UTC),
    datetime(2025, 3, 25, tzinfo=UTC),
)
# Run times of the nightly archive maintenance.
NIGHTLY_RUN_TIMES = (datetime(2025, 4, 1, 2, tzinfo=UTC), AS_OF)
