"""Generic DataFrame operators: dedup by total order, dense keys, lookups, ranges, statistics."""

from .aggregates import exact_median, modal_value
from .dedup import keep_greatest, keep_last_in_file_order
from .keys import dense_keys, position_bucket
from .lookup import broadcast_if_bounded, lookup_key, unique_lookup
from .ranges import in_any_range

__all__ = [
    "broadcast_if_bounded",
    "dense_keys",
    "exact_median",
    "in_any_range",
    "keep_greatest",
    "keep_last_in_file_order",
    "lookup_key",
    "modal_value",
    "position_bucket",
    "unique_lookup",
]
