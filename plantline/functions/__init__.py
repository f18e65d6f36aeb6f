"""Column-level domain functions: keys, product codes, calendar, measures."""

from plantline.functions.calendar import calendar_attributes
from plantline.functions.keys import surrogate_key
from plantline.functions.measures import duration_minutes, half_up_pct, scrap_rate
from plantline.functions.product import product_code, product_label
from plantline.functions.stops import PLANNED_KEYWORDS, is_planned_stop
from plantline.functions.text import is_blank, trim_spaces, ts_literal

__all__ = [
    "PLANNED_KEYWORDS",
    "calendar_attributes",
    "duration_minutes",
    "half_up_pct",
    "is_blank",
    "is_planned_stop",
    "product_code",
    "product_label",
    "scrap_rate",
    "surrogate_key",
    "trim_spaces",
    "ts_literal",
]
