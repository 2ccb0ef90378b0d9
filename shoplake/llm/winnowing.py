"""Document fingerprints by winnowing, in DataFrame functions alone.

Every run of ``GRAM`` bytes of a text without white space is hashed.  Of each
window of ``WINDOW`` consecutive hashes the smallest is kept, the rightmost at a
tie, with its position.  Two texts that share a run of GRAM + WINDOW - 1 bytes
therefore share a hash, and positions say where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM, WINDOW = 16, 32  # WINDOW must be a power of two
PLACE_BITS = 28  # texts of up to 256 MB


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _smaller(step: int) -> Callable[[Column], Column]:
    """Minima of twice as many hashes, from those at a distance of ``step``; the last window may be shorter."""
    return lambda a: F.when(F.size(a) <= step, a).otherwise(F.transform(
        F.slice(a, 1, F.size(a) - step), lambda x, i: F.least(x, F.get(a, i + step))))


def fingerprint(text: Column) -> Column:
    """The kept hashes as an array of 35 bits of hash followed by 28 bits of place from the right.

    Case and white space do not count.  A text shorter than a run is one hash;
    null, empty and blank texts give an empty array.
    """
    def hashes(data: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.octet_length(data) - (GRAM - 1)))
        last = (1 << PLACE_BITS) - 1
        return F.transform(places, lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.substring(data, i, F.lit(GRAM))), 29), PLACE_BITS)
                           + (F.lit(last).cast("long") - i))

    data = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", "").cast("binary")
    found, step = let(data, hashes), 1
    while step < WINDOW:
        found, step = let(found, _smaller(step)), 2 * step
    return F.when(text.rlike(r"\S"), F.array_distinct(found)).otherwise(F.array().cast("array<bigint>"))


def marks(found: Column) -> Column:
    """The distinct hashes of a fingerprint, without places."""
    return F.array_distinct(F.transform(found, lambda x: F.shiftright(x, PLACE_BITS)))


def places(found: Column) -> Column:
    """The 1-based byte places of a fingerprint's hashes."""
    return F.transform(found, lambda x: F.lit((1 << PLACE_BITS) - 1) - x.bitwiseAND((1 << PLACE_BITS) - 1))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of marks; 1 when both are empty."""
    return let(F.size(F.array_intersect(a, b)), lambda both: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        both / (F.size(a) + F.size(b) - both)))


def as_text(found: Column) -> Column:
    """Marks in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(found, lambda x: F.hex(x)), " ")
