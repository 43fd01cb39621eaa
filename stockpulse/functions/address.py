"""Address cleaning: zip code text and the US state to region map."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region of each US state code, as the store's locations table assigns it.
# Codes not listed (AK, ME, NH, VT, WY and anything else) have no region.
STATE_REGIONS = {
    "West of USA": ["CA", "OR", "WA", "NV", "AZ", "UT", "HI", "ID", "MT", "CO"],
    "US Center": ["ND", "SD", "NE", "KS", "OK", "IA", "MO", "MN", "IL", "WI", "IN", "MI"],
    "East of USA": ["NY", "MA", "PA", "NJ", "CT", "RI", "DE", "MD", "DC", "OH", "WV", "VA", "NC", "KY"],
    "South of USA": ["TX", "FL", "GA", "AL", "SC", "TN", "MS", "LA", "AR", "NM"],
    "Caribbean": ["PR"],
}


def clean_zip(c: Column) -> Column:
    """Zip text: '' when null, else the integer part's digits (725.0 -> '725')."""
    return F.coalesce(F.floor(F.abs(c)).cast("string"), F.lit(""))


def state_region(c: Column) -> Column:
    """Region of a state code by ``STATE_REGIONS``; null when not in the map."""
    pairs = chain.from_iterable(
        (F.lit(code), F.lit(region)) for region, codes in STATE_REGIONS.items() for code in codes
    )
    return F.try_element_at(F.create_map(*pairs), c)
