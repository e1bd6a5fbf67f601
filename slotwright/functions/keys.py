"""Key columns of the allocation model and sentinel values for "any" and "unlimited"."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CAMPAIGN = ("campaign_id",)
CAMPAIGN_HOUR = ("campaign_id", "hour")
ZONE_HOUR = ("zone_id", "hour")
HOURLY_CELL = (*ZONE_HOUR, "country", "region")
HOURLY_VARIABLE = (*HOURLY_CELL, "campaign_id", "banner_id")

RULES = ("dma", "country", "region")
ZONE_WINDOW = ("zone_id", "first_hour", "last_hour")
WINDOW_CELL = (*ZONE_WINDOW, *RULES)
WINDOW_VARIABLE = (*WINDOW_CELL, "campaign_id", "banner_id")

ANY_HOUR = -1
ANY_VALUE = "-1"
UNLIMITED = -1
PROGRAMMATIC_ZONE = -2


def key_text(key_cols: Sequence[str]) -> Column:
    """Concatenate the key columns with ``|``, for reports that combine different key types."""
    return F.concat_ws("|", *[F.col(name).cast("string") for name in key_cols])
