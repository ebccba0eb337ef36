"""Business parameters of a warehouse build.

Every rule that depends on a date, a rate or a threshold reads it from a
:class:`WarehouseParams` instance instead of the clock or a module constant,
so a rebuild with the same parameters and input stores identical tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


# Label used for a city that cannot be mapped to the geography reference.
UNKNOWN_CITY = "Non renseignée"

# Status codes of the warehouse, in surrogate-key order (1..5).
STATUS_DELIVERED = "livré"
STATUS_CANCELLED = "annulé"
STATUS_RETURNED = "retourné"
STATUS_IN_PROGRESS = "en_cours"
STATUS_UNKNOWN = "inconnu"

# Unknown label for a gender or an age band.
UNKNOWN_LABEL = "inconnu"


@dataclass(frozen=True)
class WarehouseParams:
    """Parameters shared by the cleaning rules, the model and the reports."""

    as_of: dt.date = dt.date(2025, 1, 31)
    run_date: dt.date = dt.date(2025, 1, 31)
    run_ts: dt.datetime = dt.datetime(2025, 1, 31, 2, 0, 0)
    calendar_start: dt.date = dt.date(2020, 1, 1)
    calendar_end: dt.date = dt.date(2025, 12, 31)
    open_end: dt.date = dt.date(2099, 12, 31)
    unknown_member_valid_from: dt.date = dt.date(2020, 1, 1)
    vat_rate: Decimal = Decimal("0.20")
    vat_tolerance: Decimal = Decimal("0.02")
    gold_threshold: Decimal = Decimal("15000")
    silver_threshold: Decimal = Decimal("5000")
    late_after_days: int = 3
    min_age: int = 16
    max_age: int = 100
    trailing_months: int = 12
    country: str = "Norlande"
    max_product_name_length: int = 200
    # Age band edges, closed on the right: (18, 25] is "18-24".
    age_edges: tuple = (18, 25, 35, 45, 55, 65)
    age_labels: tuple = ("<18", "18-24", "25-34", "35-44", "45-54", "55-64", "65+")


DEFAULT_PARAMS = WarehouseParams()
