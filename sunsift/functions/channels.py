"""SQL expression builders for reading channels, and anomaly thresholds for PV strings."""

from __future__ import annotations

from sunsift.functions.sql_text import sql_call, round4
from sunsift.schemas import TRACKERS

CURRENT = "Current"
VOLTAGE = "Voltage"

# Readings have four decimal places, so scaling by this factor yields integers (ticks).
FIXED_POINT_SCALE = 10_000

# A string is anomalous at or below these percent deviations from the inverter's best string.
WEAK_CURRENT_THRESHOLD = -10
WEAK_VOLTAGE_THRESHOLD = -5

# Categories for a string's current deviation. The first matching condition applies.
CURRENT_CATEGORIES = (
    ("> 0", "out of scope"),
    ("= 0", "No Anomaly"),
    ("> -10", "Producing Less"),
    ("> -20", "1 String Down or No Anomaly"),
    ("> -30", "1 String Down and 1 String Producing Less"),
    ("<= -30", "2 Strings Down or No Anomaly"),
)
VOLTAGE_CATEGORY = "out of scope"


def per_tracker(template: str) -> list[str]:
    """Render ``template`` for each tracker, substituting the tracker number for ``{n}``."""
    return [template.format(n=n) for n in TRACKERS]


def unpivot_trackers(tracker_col: str, **templates: str) -> str:
    """Build a generator expression that unpivots to one row per tracker.

    Each row has the tracker number in ``tracker_col`` and one column per template.
    """
    fields = [
        f"{{n}} AS {tracker_col}",
        *(f"{template} AS {name}" for name, template in templates.items()),
    ]
    return f"inline({sql_call('array', per_tracker(sql_call('struct', fields)))})"


def ticks(reading: str) -> str:
    """Convert a reading to a fixed-point integer stored as a double.

    Sums of these values are exact and order-independent like decimals, but as fast as doubles.
    """
    return f"rint(double({reading}) * {FIXED_POINT_SCALE})"


def percent_deviation(value: str, baseline: str) -> str:
    """Compute the percent deviation of ``value`` from ``baseline``.

    The result is null if ``value`` is null. Otherwise, a zero ``baseline`` yields 0.
    """
    return f"(IF({baseline} = 0, {value} * 0, ({value} - {baseline}) * 100 / {baseline}) + 0)"


def is_weak(current_deviation: str) -> str:
    return f"({round4(current_deviation)} <= {WEAK_CURRENT_THRESHOLD})"


def current_category(rounded_deviation: str) -> str:
    when_clauses = (
        f"WHEN {rounded_deviation} {condition} THEN '{label}'"
        for condition, label in CURRENT_CATEGORIES
    )
    return f"CASE {' '.join(when_clauses)} END"
