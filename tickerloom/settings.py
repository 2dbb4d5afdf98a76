"""Run configuration: the run date and market conventions that determine what is loaded."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run. Jobs never read the date from the system clock, so past runs are reproducible.

    The defaults describe the Vietnamese market.
    """

    run_date: date
    first_year: int = 2019
    first_quarterly_year: int = 2020
    backfill_start: date = date(2020, 1, 1)
    skipped_vendor_years: range = range(2013, 2019)
    exchanges: tuple[str, ...] = ("HOSE", "HNX")
    # Brokers, banks and insurers, whose statements use different templates.
    excluded_company_types: tuple[str, ...] = ("CK", "NH", "BH")
    # Charter capital per share and the unit of quoted prices, both in VND.
    par_value: int = 10_000
    price_unit: int = 1_000

    @property
    def years(self) -> range:
        """The years allowed in a stored table."""
        return range(self.first_year, self.run_date.year + 1)

    @property
    def finished_years(self) -> range:
        """The completed years, for which an annual income statement can exist."""
        return range(self.first_year, self.run_date.year)

    @property
    def quarterly_years(self) -> range:
        """The years for which quarterly statements are fetched and archived."""
        return range(self.first_quarterly_year, self.run_date.year + 1)

    @property
    def history_start(self) -> date:
        """The start date of the price history used to compute ratios."""
        return date(self.first_year, 1, 1)
