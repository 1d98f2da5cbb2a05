"""Street-line splitting into a street part and an apartment or suite part."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_address_unit(street: Column | str) -> tuple[Column, Column]:
    """Return ``(address1, address2)`` for a street line.

    The line is cut at every single space.  When it contains ``Apt`` or ``Suite`` (a
    case-sensitive substring, so ``5 Aptos Way`` matches) and has at least two pieces, the
    last two pieces form ``address2`` and the others ``address1``; otherwise ``address1`` is the
    line and ``address2`` is empty.  A NULL line gives NULL for both.
    """
    s = F.col(street) if isinstance(street, str) else street
    pieces = F.split(s, " ", -1)
    n = F.size(pieces)
    has_unit = (s.contains("Apt") | s.contains("Suite")) & (n >= 2)
    head = F.array_join(F.slice(pieces, 1, n - 2), " ")
    tail = F.array_join(F.slice(pieces, n - 1, 2), " ")
    address1 = F.when(s.isNull(), None).when(has_unit, F.when(n > 2, head).otherwise(F.lit(""))).otherwise(s)
    address2 = F.when(s.isNull(), None).when(has_unit, tail).otherwise(F.lit(""))
    return address1, address2
