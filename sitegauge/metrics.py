"""Shared audit definitions: device modes, metric names and the result schema."""

DESKTOP = "desktop"
MOBILE = "mobile"
MODES = (DESKTOP, MOBILE)

# Category scores, from 0 (worst) to 1 (best).
SCORES = (
    "performance_score",
    "accessibility_score",
    "best_practices_score",
    "seo_score",
)

# Page load metrics that reports give as human-readable strings, such as "1.2 s" or "1,230 ms".
DISPLAY_METRICS = (
    "first_contentful_paint",
    "largest_contentful_paint",
    "interactive",
    "speed_index",
    "total_blocking_time",
    "cumulative_layout_shift",
)

METRICS = (*SCORES, *DISPLAY_METRICS, "timing_total")
TEXT_FIELDS = ("url", "requested_url", "auditor_version", "fetch_time")
REPORT_FIELDS = (*TEXT_FIELDS, *METRICS)

# Result columns, in the order they appear in a summary file.
RESULT_COLUMNS = ("mode", *REPORT_FIELDS, "run_iteration")

# Appended to the mode in the two average rows at the top of a summary.
AVERAGE_SUFFIX = "-AVERAGE"

# Scores at or above the first threshold are good; scores below the second are poor.
GOOD_SCORE_THRESHOLD = 0.9
POOR_SCORE_THRESHOLD = 0.5

# Placeholder for all sites or sections in a totals row.
WILDCARD = "*"

_COLUMN_TYPES = {"run_iteration": "int", **dict.fromkeys(METRICS, "double")}


def audit_id(metric: str) -> str:
    """Return the report key for the display metric `metric`."""
    return metric.replace("_", "-")


def result_schema_ddl(columns: tuple[str, ...]) -> str:
    """Return the DDL schema string for the given result columns."""
    return ", ".join(f"{name} {_COLUMN_TYPES.get(name, 'string')}" for name in columns)
