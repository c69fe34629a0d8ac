"""Reference dates for the built-in queries. Jobs and operators take their dates as arguments."""

from datetime import UTC, datetime

# The daily run at which the roster and load snapshots were exported.
RUN_AT = datetime(2024, 1, 31, 12, tzinfo=UTC)

# The first daily run of the scorecard history.
FIRST_RUN_AT = datetime(2024, 1, 1, 12, tzinfo=UTC)

# The start of the logs.
LOGS_START = datetime(2023, 12, 18, tzinfo=UTC)

# Train/test cutoff: models are trained on arrivals up to this time and evaluated on the rest.
TRAINED_UNTIL = datetime(2024, 1, 17, 12, tzinfo=UTC)

# The start of the week for which dispatch volume is forecast.
FORECAST_FROM = datetime(2024, 1, 24, tzinfo=UTC)
