"""Dates, age ranges and labels shared by all jobs."""

from dataclasses import dataclass
from datetime import date

# End of the current reporting year, and the default as-of date for the folder-level jobs.
# Passing ``run_date=None`` uses today's date.
REPORTING_DATE = date(2023, 2, 28)
# The date the register started recording histories and deaths.
HISTORY_START = date(2005, 1, 1)


@dataclass(frozen=True)
class AgeRange:
    """An inclusive age range in completed years. ``oldest=None`` means no upper bound."""

    youngest: int
    oldest: int | None

    def __post_init__(self) -> None:
        if self.youngest < 0 or (
            self.oldest is not None and self.oldest < self.youngest
        ):
            raise ValueError(f"not a range of ages: {self.youngest} to {self.oldest}")

    @property
    def label(self) -> str:
        """The display label used in the report's total rows."""
        return (
            f"{self.youngest}+"
            if self.oldest is None
            else f"{self.youngest} - {self.oldest}"
        )


CHILDREN = AgeRange(0, 18)
ALL_AGES = AgeRange(0, None)

# Published report labels. Downstream consumers match the exact text, including the double space.
UNKNOWN_DISTRICT = "Unknown District"
UNKNOWN_SUBDISTRICT = "Unknown Subdistrict"
OUTSIDE_PROVINCE = "Outside Province"
PROVINCE_TOTAL = "Province Total"
OUTSIDE_TOTAL = "Outside Province  Total"
GRAND_TOTAL = "Grand Total"
UNKNOWN_SEX = "Unknown"
KNOWN_SEXES = ("F", "M")
REPORTED_SEXES = (*KNOWN_SEXES, UNKNOWN_SEX)

# Placeholder values that clerks enter when a patient's sex or address is unknown.
UNKNOWN_SEX_CODES = ("I", "U", "UNKNOWN", "")
PLACEHOLDER = "xx"


class Route:
    """Methods for assigning a place to a person, in order of precedence."""

    RESOLVED = "resolved"
    NO_ADDRESS = "no_address"
    RULE = "rule"
    OUTSIDE = "outside"
