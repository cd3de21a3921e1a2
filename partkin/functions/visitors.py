"""Column expressions that identify visitors to the search site."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partkin.functions.text import nulls_to_empty, or_empty
from partkin.schemas import VISITOR_COLUMNS


def visitor_key() -> Column:
    """Return address and user agent as a struct key, since concatenated strings could collide."""
    return F.struct(*nulls_to_empty(*VISITOR_COLUMNS))


def visitor_digest() -> Column:
    """Return a 16-byte ``visitor`` digest, for plans that shuffle the visitor key repeatedly.

    A user agent can be thousands of characters long. With SHA-256 truncated to 128 bits, the
    probability of any collision among a trillion visitors is about one in 10^15.
    """
    address, user_agent = map(or_empty, VISITOR_COLUMNS)
    length_prefixed = F.concat_ws(":", F.octet_length(address), address, user_agent)
    return F.unhex(F.left(F.sha2(length_prefixed, 256), F.lit(32))).alias("visitor")
