"""Default parameters of the fleet jobs.

``NOW`` is the evaluation instant of the dashboards, rules and nightly jobs;
``RANGE_START``/``RANGE_END`` bound the dashboard range (both inclusive).
All are UTC.  Callers pass their own values for live use.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

NOW = dt.datetime(2026, 4, 30, 12, 0, 0, tzinfo=UTC)
RANGE_START = dt.datetime(2026, 4, 23, 12, 0, 0, tzinfo=UTC)
RANGE_END = dt.datetime(2026, 4, 30, 12, 0, 0, tzinfo=UTC)

# The stored rollups used by the refresh and live-tail jobs hold buckets
# before this instant.
ROLLUP_STORED_BEFORE = dt.datetime(2026, 4, 20, 0, 0, 0, tzinfo=UTC)

STATION_ID = "P0917"

# Short chart labels: the first substring found in a lift's name decides.
LIFT_LABELS = (("Atrium", "Atrium"), ("links Campus", "Campus Li."),
               ("rechts Campus", "Campus Re."), ("Campus", "Campus"))
