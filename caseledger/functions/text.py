"""Rounding and label expressions used by the printed report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_label(c: Column | str) -> Column:
    """Chart label of a resident name.

    Removes every ' de' substring (left to right, case sensitive, so ' dell'
    becomes 'll'), then turns each remaining space into a line break.
    Labels are for display only and may collide.
    """
    no_particle = F.replace(_col(c), F.lit(" de"), F.lit(""))
    return F.replace(no_particle, F.lit(" "), F.lit("\n"))


def round_tenth(x: Column | str) -> Column:
    """Round a double to one decimal by its exact binary value, ties to even.

    This is how the report's running averages and shares round: 0.05 gives 0.1
    (its binary value is above the tie), 0.15 gives 0.1, 0.25 gives 0.2.
    """
    return F.regexp_replace(F.format_number(_col(x), 1), ",", "").cast("double")


def round_tenth_scaled(x: Column | str) -> Column:
    """Round a double to one decimal by scaling first: rint(x * 10) / 10.

    This is how the report's monthly cohort averages round: 0.05 gives 0.0,
    0.15 gives 0.2, 0.25 gives 0.2.
    """
    return F.rint(_col(x) * 10) / 10


def percent_label(share: Column | str, n: Column | str) -> Column:
    """Printable share: '0%' for an empty window, else one decimal and a '%' sign."""
    return F.when(_col(n) == 0, F.lit("0%")).otherwise(
        F.concat(F.format_string("%.1f", _col(share)), F.lit("%"))
    )
