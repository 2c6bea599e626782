"""Column-level helpers shared by the operators."""

from liftpulse.functions.rounding import (
    ratio_round,
    round_half_away,
    signed_ratio_round,
)
from liftpulse.functions.timez import (
    BERLIN,
    local_date,
    local_format,
    local_hour,
    local_midnight_utc,
    ts,
    utc,
)
from liftpulse.functions.joins import estimated_bytes, join_dimension
from liftpulse.functions.labels import band, short_label

__all__ = [
    "BERLIN",
    "band",
    "estimated_bytes",
    "join_dimension",
    "local_date",
    "local_format",
    "local_hour",
    "local_midnight_utc",
    "ratio_round",
    "round_half_away",
    "short_label",
    "signed_ratio_round",
    "ts",
    "utc",
]
