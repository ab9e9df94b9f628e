"""The parameters of one period-over-period check."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

STANDARD_TYPES = ("Cost", "Unit", "Hour")


def threshold_column(metric_type: str) -> str:
    """Name of the threshold column for a metric type (``Cost`` -> ``cost_threshold``)."""
    return f"{metric_type.lower()}_threshold"


@dataclass(frozen=True)
class CheckSpec:
    """What to compare and how.

    ``metrics`` maps each metric column to its metric type (``Cost``,
    ``Unit``, ``Hour`` or any other name); a mapping cannot pair too few
    or too many types with the metrics.  ``scope_column`` is the dimension
    whose value picks the country's thresholds.  ``where`` is one boolean
    Spark SQL expression applied to both snapshots; blank keeps every row.

    ``include_vanished`` also reports groups found only in the previous
    snapshot (current sums 0).  ``null_safe_keys`` lets a NULL dimension
    value match NULL in the other snapshot; by default it matches nothing.
    """

    pipeline: str
    module: str
    dimensions: tuple[str, ...]
    metrics: tuple[tuple[str, str], ...]
    scope_column: str
    default_threshold: Decimal | int | float = 15
    where: str | None = None
    current_label: str = ""
    previous_label: str = ""
    dataset: str | None = None
    include_vanished: bool = False
    null_safe_keys: bool = False

    def __post_init__(self):
        object.__setattr__(self, "dimensions", tuple(self.dimensions))
        metrics = self.metrics
        if isinstance(metrics, dict):
            metrics = tuple(metrics.items())
        object.__setattr__(self, "metrics", tuple((m, t) for m, t in metrics))
        if not self.dimensions:
            raise ValueError("at least one dimension is required")
        if not self.metrics:
            raise ValueError("at least one metric is required")
        names = [m for m, _ in self.metrics]
        if len(set(names)) != len(names):
            raise ValueError("a metric is listed twice")
        columns = {}
        for t in self.threshold_types:
            key = threshold_column(t)
            if key in columns and columns[key] != t:
                raise ValueError(f"metric types {columns[key]!r} and {t!r} share one threshold column")
            columns[key] = t

    @property
    def metric_names(self) -> list[str]:
        return [m for m, _ in self.metrics]

    @property
    def requested_types(self) -> list[str]:
        seen: list[str] = []
        for _, t in self.metrics:
            if t not in seen:
                seen.append(t)
        return seen

    @property
    def threshold_types(self) -> list[str]:
        """Types that get a threshold column: the standard three, then any other requested type."""
        out = list(STANDARD_TYPES)
        for t in self.requested_types:
            if t not in out:
                out.append(t)
        return out

    @property
    def threshold_columns(self) -> list[str]:
        return [threshold_column(t) for t in self.threshold_types]

    @property
    def default(self) -> Decimal:
        return Decimal(str(self.default_threshold))

    @property
    def filter_is_blank(self) -> bool:
        return self.where is None or not self.where.strip()
