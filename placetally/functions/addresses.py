"""Column expressions over the four address lines and the postal code."""

from pyspark.sql import Column
from pyspark.sql.functions import rtrim

from placetally.functions.text import contains_any, match_key
from placetally.settings import PLACEHOLDER

ADDRESS_LINE_COLUMNS = (
    "address_line1",
    "address_line2",
    "address_line3",
    "address_line4",
)
HOME_KEY_COLUMNS = ("home_line", "home_code")


def has_placeholder() -> Column:
    """Check whether any address line contains the "address not known" placeholder."""
    return contains_any(ADDRESS_LINE_COLUMNS, [PLACEHOLDER])


def has_home_key() -> Column:
    """Check that the address has a non-blank first line and postal code, and no placeholder."""
    return (
        (rtrim("address_line1") != "")
        & (rtrim("postal_code") != "")
        & ~has_placeholder()
    )


def home_key_columns() -> list[Column]:
    """Return the ``HOME_KEY_COLUMNS``, a normalised key shared by addresses of the same home."""
    return [
        match_key("address_line1").alias("home_line"),
        match_key("postal_code").alias("home_code"),
    ]
