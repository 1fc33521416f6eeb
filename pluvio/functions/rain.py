"""The rain flag.

An observation rains when it reports any precipitation over the trailing three
hours or its description contains "rain" in any ASCII letter case. Any
precipitation counts, even snow, and "Snow Grains" contains "rain" while
"Drizzle" does not. Full-width letters are not folded. Missing values mean no,
so the flag is never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions fold case for ASCII letters only unless asked otherwise.
RAIN_PATTERN = "(?i)rain"


def rain_flag(amount: str | Column = "precipitation_last_3h_mm",
              text: str | Column = "weather_description",
              pattern: str = RAIN_PATTERN) -> Column:
    """True when ``amount`` is above zero or ``text`` matches ``pattern``."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    text = F.col(text) if isinstance(text, str) else text
    return (F.coalesce(amount, F.lit(0.0)) > 0) | F.coalesce(text.rlike(pattern), F.lit(False))
