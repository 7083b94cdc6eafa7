"""Default timestamps and channel for named queries called with only a data directory.

These make such calls reproducible. Operators, jobs and the CLI default to the current time.
"""

from datetime import datetime, timezone

AS_OF = datetime(2024, 2, 29, 23, 59, tzinfo=timezone.utc)
SERVICE_AS_OF = datetime(2024, 3, 1, 0, 4, tzinfo=timezone.utc)
SCORES_AS_OF = datetime(2024, 3, 1, 0, 5, tzinfo=timezone.utc)
# Models train on data before this day and predict from this day onward.
PREDICTION_DAY = datetime(2024, 2, 29, tzinfo=timezone.utc)
CHANNEL = "velmora_arena"
