"""Status and eligibility predicates.

A purchase counts toward GMV when its latest version is approved and
released.  The status test is an exact, case- and space-sensitive match;
a null status fails it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one status value that counts as a paid, approved purchase.
APPROVED = "APROVADA"

# Statuses that undo an approved sale: refunded, charged back, cancelled.
REVERSAL_STATUSES = ["REEMBOLSADA", "CHARGEBACK", "CANCELADA"]


def is_approved(status: str = "purchase_status") -> Column:
    """Exact match with the approved status; null is false, not null."""
    return F.coalesce(F.col(status) == F.lit(APPROVED), F.lit(False))


def is_gmv_eligible(status: str = "purchase_status",
                    release: str = "release_date") -> Column:
    """Approved and released: the version's amount counts toward GMV."""
    return is_approved(status) & F.col(release).isNotNull()


def in_half_open_range(column: str, start: Column, end: Column) -> Column:
    """``start <= column < end``."""
    return (F.col(column) >= start) & (F.col(column) < end)
