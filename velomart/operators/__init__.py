"""Schema-agnostic DataFrame operators: each takes column names as parameters."""

from velomart.operators.calendar import calendar, covered_days
from velomart.operators.conform import Field, conform_columns
from velomart.operators.joins import lookup, missing_keys, point_in_time_join
from velomart.operators.latest import (
    as_of_snapshots,
    carry_forward,
    join_runs,
    latest_per_key,
    merge_runs,
    number_snapshots,
    runs_without,
    visible_from,
)
from velomart.operators.metrics import count_duplicate_keys, duplicate_keys, reaggregate, sales_metrics
from velomart.operators.quality import (
    QualityGateError,
    assert_unique,
    expect_drop,
    expect_metrics,
    expect_quarantine,
    gate,
)
from velomart.operators.scd import (
    infer_members,
    resolve_late_members,
    scd1_apply,
    scd2_apply,
    scd2_backfill,
)

__all__ = [
    "Field",
    "QualityGateError",
    "as_of_snapshots",
    "assert_unique",
    "calendar",
    "carry_forward",
    "conform_columns",
    "count_duplicate_keys",
    "covered_days",
    "duplicate_keys",
    "expect_drop",
    "expect_metrics",
    "expect_quarantine",
    "gate",
    "infer_members",
    "join_runs",
    "latest_per_key",
    "lookup",
    "merge_runs",
    "missing_keys",
    "number_snapshots",
    "point_in_time_join",
    "reaggregate",
    "resolve_late_members",
    "runs_without",
    "sales_metrics",
    "scd1_apply",
    "scd2_apply",
    "scd2_backfill",
    "visible_from",
]
