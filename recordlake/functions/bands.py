"""Year bands used to assign rows to shards."""

import re
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column

from recordlake.functions.expressions import ColumnOrName, built_once, first_true_key
from recordlake.functions.ids import id_year


@dataclass(frozen=True)
class Bands:
    """Year ranges defined by ascending, inclusive upper bounds, plus a final open-ended band."""

    uppers: tuple[int, ...] = (2022, 2025)

    def __post_init__(self):
        if not self.uppers or any(low >= high for low, high in pairwise(self.uppers)):
            raise ValueError(f"band bounds must be ascending years, not {self.uppers}")

    @classmethod
    def tidy(cls, raw_bounds: object) -> "Bands":
        """Parse user-supplied bounds: drop non-integers, deduplicate and sort.

        Falls back to the default bands if no valid bounds remain.
        """
        if not isinstance(raw_bounds, list | tuple | set):
            return cls()
        tokens = (str(bound).strip() for bound in raw_bounds)
        years = {int(token) for token in tokens if re.fullmatch("-?[0-9]+", token)}
        return cls(tuple(sorted(years))) if years else cls()

    @property
    def names(self) -> list[str]:
        """The shard names, oldest band first."""
        return [
            f"cve_{self.uppers[0]}_and_before",
            *(f"cve_{low + 1}_to_{high}" for low, high in pairwise(self.uppers)),
            f"cve_{self.uppers[-1] + 1}_to_now",
        ]

    def of_year(self, year: Column) -> Column:
        """Return the band name for a year, or null if the year is null."""
        conditions = [*(year <= upper for upper in self.uppers), year.isNotNull()]
        return first_true_key(dict(zip(self.names, conditions)))

    @built_once
    def of_id(self, cve_id: ColumnOrName = "cve_id") -> Column:
        """Return the band name for a CVE ID's year, or null if the ID has no year."""
        return self.of_year(id_year(cve_id))
