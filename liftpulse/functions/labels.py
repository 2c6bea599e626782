"""Labels and colour bands of the dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_label(name: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The label of the first ``(substring, label)`` rule that occurs in ``name``, else the name."""
    out = name
    for needle, label in reversed(rules):
        out = F.when(name.contains(needle), F.lit(label)).otherwise(out)
    return out


def band(value: Column, steps: Sequence[float],
         labels: Sequence[str] = ("green", "yellow", "red")) -> Column:
    """The highest threshold step that ``value`` reaches; NULL stays NULL.

    ``steps`` are ascending; ``labels`` has one more entry than ``steps``.
    """
    out = F.lit(labels[0])
    for step, label in zip(steps, labels[1:]):
        out = F.when(value >= F.lit(step), F.lit(label)).otherwise(out)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(out)
