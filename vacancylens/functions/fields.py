"""Conversions from raw posting fields to typed values. Invalid input returns null instead of raising an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancylens.functions.numbers import as_column, finite_or_null, midpoint
from vacancylens.functions.text import null_to_empty, empty_to_null, strip
from vacancylens.settings import FIXED_EUR_RATES


def city(location: Column | str = "location") -> Column:
    """Return the location's most specific area name, falling back to its display name if that is blank."""
    location = as_column(location)
    most_specific = F.try_element_at(location["area"], F.lit(-1))
    return F.coalesce(
        empty_to_null(strip(most_specific)),
        empty_to_null(strip(location["display_name"])),
    )


def area_path(location: Column | str = "location") -> Column:
    """Return the location's stripped area names from the country down, stopping before the first blank one."""
    names = F.transform(
        F.coalesce(as_column(location)["area"], F.array()),
        lambda name: strip(null_to_empty(name)),
    )
    first_blank = F.array_position(F.array_append(names, ""), "")
    return F.slice(names, 1, first_blank.cast("int") - 1)


def predicted_flag(text: Column | str = "salary_is_predicted") -> Column:
    """Parse a boolean flag: true for a non-zero integer or 'true', false for zero or 'false', otherwise null."""
    text = F.trim(text)
    return F.when(text.rlike(r"(?i)^([+-]?0+|false)\z"), False).when(
        text.rlike(r"(?i)^([+-]?[0-9]+|true)\z"), True
    )


def salary_mid(
    low: Column | str = "salary_min", high: Column | str = "salary_max"
) -> Column:
    """Return the mean of the salary bounds, ignoring null and non-finite values."""
    return midpoint(finite_or_null(low), finite_or_null(high))


def fixed_eur_rate(
    country: Column | str = "country", rates: Mapping[str, float] = FIXED_EUR_RATES
) -> Column:
    """Return the exchange rate in euros per unit of the country's currency, or 1 if it is not in ``rates``."""
    return F.coalesce(
        *[F.when(as_column(country) == name, rate) for name, rate in rates.items()],
        F.lit(1.0)
    )
