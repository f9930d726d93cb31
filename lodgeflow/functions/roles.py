"""Who may change what."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ADMIN_GROUP = "lodging-admins"
GROUP_CLAIM_TYPES = ("groups", "idp_groups")


def is_admin(claims: Column, admin_group: str = ADMIN_GROUP,
             claim_types: Sequence[str] = GROUP_CLAIM_TYPES) -> Column:
    """True when the first group claim of an accepted type lists the admin group.

    Only that first claim counts; later claims are ignored, and the group name
    is compared exactly.  NULL or empty claims give false.
    """
    types = list(claim_types)
    first = F.get(F.filter(claims, lambda c: c["typ"].isin(types)), 0)
    return F.coalesce(F.array_contains(first["val"], F.lit(admin_group)), F.lit(False))
