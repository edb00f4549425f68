"""Names, dates and types shared across the library."""

from datetime import date, timedelta
from typing import NamedTuple


class Tenor(NamedTuple):
    """A standard maturity. Sequences of tenors are always ordered from shortest to longest."""

    maturity: str
    months: int


class Horizon(NamedTuple):
    """A lookback period of whole calendar years plus days."""

    name: str
    years: int = 0
    days: int = 0


# The maturities of a complete government yield curve.
STANDARD_TENORS = (
    Tenor("1M", 1),
    Tenor("3M", 3),
    Tenor("6M", 6),
    Tenor("1Y", 12),
    Tenor("2Y", 24),
    Tenor("3Y", 36),
    Tenor("5Y", 60),
    Tenor("7Y", 84),
    Tenor("10Y", 120),
    Tenor("20Y", 240),
    Tenor("30Y", 360),
)

# The term spread is the long leg minus the short leg. A negative spread means an inverted curve.
LONG_LEG = "10Y"
SHORT_LEG = "2Y"
SPREAD_NAME = "10Y-2Y"

# The most widely quoted maturities, used to compare curves.
KEY_MATURITIES = ("3M", "2Y", "5Y", "10Y")

# The two kinds of series in a catalog.
CURVE = "curve"
INDICATOR = "indicator"

# Indicators published with a curve, in the order they appear in output documents.
UNEMPLOYMENT = "unemployment"
INFLATION = "cpi_yoy"
POLICY_RATE = "fed_funds"
INDICATOR_NAMES = (UNEMPLOYMENT, INFLATION, POLICY_RATE)

# Market turning points included in history documents as navigation shortcuts.
NOTABLE_DATES = {
    "dot_com_bubble": date(2000, 3, 10),
    "great_recession": date(2007, 12, 1),
    "2008_financial_crisis": date(2008, 9, 15),
    "2020_covid": date(2020, 3, 23),
    "2022_rate_hikes": date(2022, 11, 1),
}

# Lookback periods used in range tables.
LAST_52_WEEKS = Horizon("52W", days=364)
HORIZONS = (
    LAST_52_WEEKS,
    Horizon("2Y", years=2),
    Horizon("5Y", years=5),
    Horizon("10Y", years=10),
    Horizon("50Y", years=50),
)

# Earliest date included in a backfill.
HISTORY_START = date(1960, 1, 1)

# How often to poll the provider for the latest observations.
POLL_INTERVAL = timedelta(minutes=15)

# Maximum number of rows the provider returns per series.
PROVIDER_ROW_LIMIT = 100_000

# HTTP statuses for rate limiting and server errors. Like a missing response, these are retryable.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

# The provider's sentinel for a missing or withdrawn value.
MISSING_VALUE = "."

# Column comment on ``economy_id`` in tables registered with Spark as bucketed by economy.
BUCKET_KEY_COMMENT = "Rows are stored in buckets by this column"

# Rates are stored in percent with two decimals. A difference of two yields needs one more digit.
YIELD_TYPE = "decimal(6,2)"
SPREAD_TYPE = "decimal(7,2)"
INDICATOR_TYPE = "decimal(10,2)"
STORED_TYPES = {CURVE: YIELD_TYPE, INDICATOR: INDICATOR_TYPE}
