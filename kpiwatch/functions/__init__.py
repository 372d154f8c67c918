"""Column functions: rounding, ratios, labels and time helpers."""

from kpiwatch.functions.scalars import (
    bucket_start, ctr, date_label, direction, fmt2, pct_change, relative_change,
    round2, signed_pct_label, slot_label,
)
from kpiwatch.functions.times import (
    date_lit, day_start, instant, open_bucket_start, run_date, ts_lit,
)

__all__ = [
    "bucket_start", "ctr", "date_label", "direction", "fmt2", "pct_change",
    "relative_change", "round2", "signed_pct_label", "slot_label",
    "date_lit", "day_start", "instant", "open_bucket_start", "run_date", "ts_lit",
]
