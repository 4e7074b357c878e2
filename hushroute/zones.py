"""The ordered zone list and the column expressions that depend on it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, nullif

from hushroute.bounded import collect_bounded
from hushroute.functions.bits import one_hot
from hushroute.functions.literals import string_array_literal

# This limit makes broadcasts, collects and unpartitioned windows over a route table safe:
# the table has at most MAX_ZONES squared rows, regardless of the number of trips.
MAX_ZONES = 256
MAX_ROUTES = MAX_ZONES**2

# Default zone list: the administrative codes of Seoul's 25 districts.
SEOUL_DISTRICTS = tuple("""
    1111 1114 1117 1120 1121 1123 1126 1129 1130 1132 1135 1138 1141
    1144 1147 1150 1153 1154 1156 1159 1162 1165 1168 1171 1174
    """.split())


@dataclass(frozen=True)
class Zones:
    """Zone codes in their configured order. Bit k of a report corresponds to the k-th code."""

    codes: tuple[str, ...] = SEOUL_DISTRICTS

    def __post_init__(self) -> None:
        object.__setattr__(self, "codes", tuple(self.codes))
        if not 1 <= len(self.codes) <= MAX_ZONES:
            raise ValueError(
                f"a zone list holds 1 to {MAX_ZONES} codes, not {len(self.codes)}"
            )
        if not all(self.codes) or len(set(self.codes)) != len(self.codes):
            raise ValueError("zone codes must be non-empty and distinct")

    @classmethod
    def from_table(cls, zone_codes: DataFrame) -> Zones:
        """Load the zone list from a table with ``zone_code`` and ``zone_pos`` columns."""
        rows = collect_bounded(
            zone_codes.select("zone_pos", "zone_code"), MAX_ZONES, "zone list"
        )
        return cls(tuple(code for _, code in sorted(rows)))

    def __len__(self) -> int:
        return len(self.codes)

    def first(self, count: int) -> Zones:
        """Return the first ``count`` zones. Raise ``ValueError`` if ``count`` is out of range."""
        if not 1 <= count <= len(self):
            raise ValueError(
                f"the zone count must be between 1 and {len(self)}, not {count}"
            )
        return Zones(self.codes[:count])

    def by_code(self) -> Zones:
        """Return the zones sorted by ascending code, so that ``first`` selects the lowest codes."""
        return Zones(tuple(sorted(self.codes)))

    def contains(self, column: str) -> Column:
        """Return whether the column exactly matches a zone code, or null for null input."""
        return col(column).isin(*self.codes)

    def position(self, column: str) -> Column:
        """Return the code's 1-based position in the list, or null for an unknown code."""
        position = array_position(string_array_literal(self.codes), col(column)).cast(
            "int"
        )
        return nullif(position, lit(0))

    def code_at(self, position: Column) -> Column:
        """Return the code at the given 1-based position."""
        return get(string_array_literal(self.codes), position.cast("int") - 1)

    def mask(self, column: str) -> Column:
        """Return the code as a one-hot bit string, or null for an unknown code."""
        return one_hot(self.position(column), len(self))
