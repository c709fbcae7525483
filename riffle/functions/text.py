"""Display strings: artist credits, mm:ss durations, two-decimal values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def artist_names(artists: Column) -> Column:
    """All artist names of an array of artist structs, in list order, nulls kept."""
    return F.transform(artists, lambda a: a["name"])


def artist_line(names: Column) -> Column:
    """Non-null names joined by a line feed; empty text when there are none."""
    return F.coalesce(F.array_join(F.filter(names, lambda n: n.isNotNull()), "\n"), F.lit(""))


def primary_artist(artists: Column) -> Column:
    return F.get(artists, 0)["name"]


def primary_image(album: Column) -> Column:
    return F.get(album["images"], 0)["url"]


def duration_text(ms: Column) -> Column:
    """Zero-padded minutes and seconds; minutes never roll into hours."""
    minutes = F.floor(ms / F.lit(60000))
    seconds = F.floor(F.pmod(ms, F.lit(60000)) / F.lit(1000))
    return F.when(ms.isNotNull(), F.format_string("%02d:%02d", minutes, seconds))


def two_decimals(value: Column) -> Column:
    """Round half away from zero on the exact binary value; two digits after the point.

    Spark's own rounding starts from the shortest decimal form of a double, so
    1.005 (stored as 1.00499...) would round up. Here the fraction is taken apart
    into 60 bits, and the hundredths are counted in whole numbers. Values that are
    not finite give null.
    """
    half = 2**30
    size = F.when(F.abs(value) < 2.0**63, F.abs(value))
    whole = F.floor(size)
    high = (size - whole) * float(half)
    low = (high - F.floor(high)) * float(half)
    cents = F.shiftright(F.floor(high) * 100 + F.shiftright(F.floor(low) * 100, 30) + half // 2, 30)
    sign = F.when(value < 0, "-").otherwise("")
    text = F.format_string("%s%d.%02d", sign, whole + F.when(cents == 100, 1).otherwise(0), cents % 100)
    # Larger values exceed a long; they have no fraction and are shown to 17 digits.
    return F.when(size.isNotNull(), text).when(F.abs(value) < float("inf"), F.format_string("%.2f", value))
