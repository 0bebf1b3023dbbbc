"""Surrogate keys of the star schema.

Both keys are lower-case hex SHA-256 of normalised parts joined by ``|``.
They are deterministic, so a re-run (or a retried task) gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftledger.functions.util import as_col


def _part(c) -> Column:
    return F.upper(F.trim(F.coalesce(as_col(c), F.lit(""))))


def contributor_key(last="contributor_last_name", first="contributor_first_name",
                    postal="contributor_postal_code") -> Column:
    """SHA-256 of ``LAST|FIRST|POSTAL``; the middle initial is left out on purpose."""
    return F.sha2(F.concat_ws("|", _part(last), _part(first), _part(postal)), 256)


def event_key(event="electoral_event", date="fiscal_election_date") -> Column:
    """SHA-256 of ``EVENT|yyyy-mm-dd`` over the parsed fiscal date."""
    d = F.coalesce(as_col(date).cast("string"), F.lit(""))
    return F.sha2(F.concat_ws("|", _part(event), d), 256)
