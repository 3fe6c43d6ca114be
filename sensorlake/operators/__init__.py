"""Reusable DataFrame operators: as-of attachment, first-per-key, global numbering,
per-series gap work and descriptive statistics."""

from sensorlake.operators.asof import attach_versions, version_intervals
from sensorlake.operators.dedup import first_per_key, flag_first_per_key, null_safe_join
from sensorlake.operators.sequence import number_rows
from sensorlake.operators.series import (detect_gaps, fill_forward, impute_median,
                                         interpolate_gaps, number_runs)
from sensorlake.operators.stats import describe_columns

__all__ = [
    "attach_versions", "version_intervals", "first_per_key", "flag_first_per_key",
    "null_safe_join", "number_rows", "detect_gaps", "fill_forward", "impute_median",
    "interpolate_gaps", "number_runs", "describe_columns",
]
