"""High-precision logarithm for reliably detecting tied scores."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookup table for ln(128/128) to ln(256/128), split into 32-bit high parts, which sum exactly, and low-order residuals.
_LOG_TABLE_STEPS = 128
_LOG_TABLE = [
    (Decimal(step) / _LOG_TABLE_STEPS).ln()
    for step in range(_LOG_TABLE_STEPS, 2 * _LOG_TABLE_STEPS + 1)
]
_LOG_HIGH_PARTS = [int(value * 2**32) / 2**32 for value in _LOG_TABLE]
_LOG_LOW_PARTS = [
    float(value - Decimal(high)) for value, high in zip(_LOG_TABLE, _LOG_HIGH_PARTS)
]


def precise_log(value: Column) -> Column:
    """Return the natural logarithm of a value in [1, 2**62], correctly rounded in nearly all cases.

    Spark's ``log`` is off in the last bit for one in twelve values. For example, it gives ``log(9) > 2 * log(3)``,
    which would rank one term above another with the same score. Range reduction limits Spark's logarithm to a
    factor close to 1, where the error is negligible.
    """
    exponent = F.floor(F.log2(value)).cast("int")
    scaled = (
        value
        * _LOG_TABLE_STEPS
        / F.call_function("shiftleft", F.lit(1).cast("long"), exponent)
    )
    nearest = F.rint(scaled)

    def lookup_log(parts: list[float]) -> Column:
        table = F.expr(f"array({', '.join(f'{part!r}D' for part in parts)})")
        return exponent * parts[-1] + F.get(
            table, nearest.cast("int") - _LOG_TABLE_STEPS
        )

    return lookup_log(_LOG_HIGH_PARTS) + (
        lookup_log(_LOG_LOW_PARTS) + F.log1p((scaled - nearest) / nearest)
    )
