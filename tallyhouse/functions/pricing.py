"""Vote pricing by edition and mode. All monetary values are decimals."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class Rate:
    """The price per vote for `modes` from `first_year` to `last_year` inclusive. None means unbounded."""

    modes: tuple[str, ...]
    price: Decimal
    first_year: int | None = None
    last_year: int | None = None

    def covers(self, year: Column, mode: Column) -> Column:
        condition = mode.isin(list(self.modes)) & year.isNotNull()
        if self.first_year is not None:
            condition &= year >= self.first_year
        if self.last_year is not None:
            condition &= year <= self.last_year
        return condition


Tariff = Sequence[Rate]

SOCIAL_MODES = ("Facebook", "Instagram")
DIRECT_MODES = ("Web", "Phone")

# Prices per vote for all editions: one set through 2021 and another from 2022 onwards.
TARIFF_BY_PERIOD = (
    Rate(SOCIAL_MODES, Decimal("0.20"), last_year=2021),
    Rate(DIRECT_MODES, Decimal("0.50"), last_year=2021),
    Rate(SOCIAL_MODES, Decimal("0.50"), first_year=2022),
    Rate(DIRECT_MODES, Decimal("1.00"), first_year=2022),
)

# Prices per vote for the 2021 and 2023 editions only.
TARIFF_BY_YEAR = (
    Rate(SOCIAL_MODES, Decimal("0.20"), 2021, 2021),
    Rate(DIRECT_MODES, Decimal("0.50"), 2021, 2021),
    Rate(SOCIAL_MODES, Decimal("0.50"), 2023, 2023),
    Rate(DIRECT_MODES, Decimal("1.00"), 2023, 2023),
)


def tariff_to_json(tariff: Tariff) -> list[dict]:
    return [{**asdict(rate), "price": str(rate.price)} for rate in tariff]


def tariff_from_json(rates: Sequence[Mapping]) -> Tariff:
    """Build a tariff from JSON objects with `modes`, `price` and optional `first_year` and `last_year`."""
    return [
        Rate(**{**rate, "modes": tuple(rate["modes"]), "price": Decimal(rate["price"])})
        for rate in rates
    ]


def unit_price(
    year_col: str, mode_col: str, tariff: Tariff = TARIFF_BY_PERIOD
) -> Column:
    """Return the price of the first rate matching the year and mode columns, or 0.00 if none matches."""
    prices = [
        F.when(
            rate.covers(F.col(year_col), F.col(mode_col)),
            F.lit(rate.price).cast(PRICE_TYPE),
        )
        for rate in tariff
    ]
    return F.coalesce(*prices, F.lit(0).cast(PRICE_TYPE))


def total_cost(price: Column, vote_count: Column) -> Column:
    """Return the exact cost of `vote_count` votes. Aggregating first avoids per-vote decimal arithmetic."""
    return (price * vote_count).cast(AMOUNT_TYPE)
