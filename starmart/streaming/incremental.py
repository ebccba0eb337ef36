"""Keep a stored cleaned orders table current as new order lines arrive.

The store keeps one *decision* per order id: the latest line seen (greatest
line_no) with its cleaned values, or the rule it failed.  A new batch is
decided the same way and merged by keeping, per order id, the decision of
the greater line_no.  So a later line replaces an earlier decision (an order
whose latest line fails a rule loses its row), an older line arriving late
changes nothing, and applying the same batch twice gives the same table.
The cleaned orders table is the set of valid decisions; it equals
``clean_orders`` over all lines merged so far.

A merge writes only the decisions of its batch, as a new part of the table, so it
costs the same however large the table is.  Readers take the latest decision of each
order over all parts.  Once the later parts outweigh the first, all are folded into
one, which replaces and deletes the superseded rows for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import keep_greatest
from ..plans.orders import cleaned_columns, evaluate_last_lines
from ..settings import WarehouseParams
from ..sinks.partitions import PartitionedTables

DECISIONS = "order_decisions"
PART = "part"
# Parts are folded when the later ones have this many times the rows of the first.  Folds
# then get rarer as the table grows, and rewrite each row about once in all.
FOLD_AT = 3


def order_decisions(lines: DataFrame, city_lookup: DataFrame, params: WarehouseParams) -> DataFrame:
    """One row per order id of ``lines``: its latest line's cleaned values and reject reason."""
    return cleaned_columns(evaluate_last_lines(lines, city_lookup, params), keep_reject=True)


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Per order id, the decision with the greatest line_no (equal line_no: the same line)."""
    return keep_greatest(decisions, ["order_id"], ["line_no", "reject"])


def valid(decisions: DataFrame) -> DataFrame:
    """The cleaned orders among decisions."""
    return decisions.where(F.col("reject").isNull()).drop("reject")


class CleanedOrdersStore:
    """Decisions of cleaned orders in a table of ``tables``, in parts that each hold an order id once."""

    def __init__(self, tables: PartitionedTables, city_lookup: DataFrame, params: WarehouseParams):
        self.tables = tables
        self.city_lookup = city_lookup
        self.params = params

    def decide(self, lines: DataFrame) -> DataFrame:
        """The decisions of a batch of raw order lines."""
        return order_decisions(lines, self.city_lookup, self.params)

    def decisions(self) -> DataFrame | None:
        """The latest decision of every order, None before the first merge."""
        rows = self.tables.read(DECISIONS)
        if rows is None:
            return None
        return rows.drop(PART) if len(self.tables.parts(DECISIONS)) == 1 else latest_decisions(rows.drop(PART))

    def stage(self, lines: DataFrame) -> tuple[DataFrame, str]:
        """The decisions of a batch, stored but not yet part of the table, and their folder."""
        return self.tables.stage(DECISIONS, self.decide(lines))

    def keep(self, decided: DataFrame, folder: str | None = None) -> None:
        """Add the decisions of a batch, from ``folder`` if they are staged; adding them again changes nothing."""
        self.tables.add_part(DECISIONS, decided, PART, folder)
        sizes = [r[1] for r in self.tables.read(DECISIONS).groupBy(PART).count().orderBy(PART).collect()]
        if sum(sizes[1:]) > FOLD_AT * sizes[0]:
            self.fold()

    def fold(self) -> None:
        """Replace all parts by one with the latest decision of each order."""
        parts = self.tables.parts(DECISIONS)
        if len(parts) > 1:
            self.tables.add_part(DECISIONS, self.decisions(), PART)
            self.tables.drop_parts(DECISIONS, PART, parts)

    def merge(self, lines: DataFrame) -> None:
        """Merge raw order lines; merging the same lines again changes nothing."""
        self.keep(self.decide(lines))

    def cleaned(self) -> DataFrame:
        """The cleaned orders table: valid decisions only."""
        decisions = self.decisions()
        if decisions is None:
            raise RuntimeError("no order lines merged yet")
        return valid(decisions)
