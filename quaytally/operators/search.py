"""Dashboard search filters for line-up rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quaytally.functions.text import clean_name
from quaytally.operators.frames import drop_incomplete

# Longer ranges prune too little data to justify an extra string predicate per year.
_MAX_PUSHDOWN_YEARS = 10


def is_one_of(column: str, names: Sequence[str]) -> Column:
    """Check whether `column` is in `names`, ignoring case and padding; true if `names` is empty."""
    normalized_names = [name.strip(" ").upper() for name in names]
    return clean_name(column).isin(normalized_names) if names else lit(True)


@dataclass(frozen=True)
class Search:
    """Filter criteria: an inclusive berthing date range and lists of products, ports and agents.

    Empty criteria are ignored. Name matching ignores case and padding.
    """

    first_etb: date | None = None
    last_etb: date | None = None
    products: Sequence[str] = ()
    ports: Sequence[str] = ()
    agents: Sequence[str] = ()

    @property
    def etb_years(self) -> Sequence[int]:
        """The ETB years for predicate pushdown; empty if the range is open-ended or too long."""
        if not (self.first_etb and self.last_etb):
            return ()
        years = range(self.first_etb.year, self.last_etb.year + 1)
        return years if len(years) <= _MAX_PUSHDOWN_YEARS else ()

    def apply(self, lineups: DataFrame) -> DataFrame:
        """Filter typed line-up rows by these criteria, leaving their values unchanged."""
        name_filters = {
            "product": self.products,
            "port": self.ports,
            "agent": self.agents,
        }
        for column, names in name_filters.items():
            if names:
                lineups = lineups.filter(is_one_of(column, names))
        if self.first_etb or self.last_etb:
            lineups = drop_incomplete(lineups, "etb")
        if self.first_etb:
            lineups = lineups.filter(col("etb") >= self.first_etb)
        if self.last_etb:
            lineups = lineups.filter(col("etb") <= self.last_etb)
        return lineups
