"""DataFrame -> DataFrame building blocks of the reports."""

from shapetally.operators.aggregates import (
    fanout_safe_sum,
    group_report,
    keyed_values,
    load_row_count,
)
from shapetally.operators.calendar import date_series, step_calendar, step_day_pairs
from shapetally.operators.filters import (
    COUNTED_STATES,
    conform_report,
    current_round,
    in_projects,
    ingestion_stamp,
    project_filter,
    reporting_window,
    state_filter,
    step_filter,
)
from shapetally.operators.joins import join_answers, join_shapes, join_step, join_task
from shapetally.operators.ordering import order_report, top_rows

__all__ = [
    "COUNTED_STATES",
    "conform_report",
    "current_round",
    "date_series",
    "fanout_safe_sum",
    "group_report",
    "in_projects",
    "ingestion_stamp",
    "join_answers",
    "join_shapes",
    "join_step",
    "join_task",
    "keyed_values",
    "load_row_count",
    "order_report",
    "project_filter",
    "reporting_window",
    "state_filter",
    "step_calendar",
    "step_day_pairs",
    "step_filter",
    "top_rows",
]
