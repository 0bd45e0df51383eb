"""Label normalisation for tiers, statuses and return reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Return reasons the order system offers; anything else is grouped.
KNOWN_REASONS = (
    "arrived_late",
    "wrong_item",
    "not_as_described",
    "defective",
    "changed_mind",
    "duplicate_order",
)

# Final and intermediate order states, in the order reports list them.
ORDER_STATUSES = ("delivered", "shipped", "pending", "cancelled", "returned")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_tier(c: str | Column = "customer_tier") -> Column:
    """Lower-case the tier without trimming, as the cleaning step does."""
    return F.lower(_col(c))


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def canonical_label(c: str | Column) -> Column:
    """Lower-case and strip surrounding white space."""
    return F.lower(strip_space(c))


def reason_group(c: str | Column = "reason") -> Column:
    """Known reason (lower-cased, trimmed), 'other' for free text starting 'other:', else 'unknown'."""
    r = canonical_label(c)
    return (
        F.when(r.isin(*KNOWN_REASONS), r)
        .when(r.startswith("other:"), F.lit("other"))
        .otherwise(F.lit("unknown"))
    )
