"""The reporting clock used when a job is not given one.

Jobs take ``as_of`` (the report date), ``now`` (the load and calculation stamp) and
``run_id`` as arguments so a run can be reproduced exactly; these are the values
used when the caller passes none.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2026, 12, 31)
NOW = dt.datetime(2026, 12, 31, 18, 0, 0, tzinfo=dt.timezone.utc)
RUN_ID = "run-1"
