from stockledger.functions.quantities import (
    MULTIPLIER_PATTERN,
    day_range,
    holding_gain,
    multiplier_value,
    parse_day,
    signed_quantity,
)

__all__ = ["MULTIPLIER_PATTERN", "day_range", "holding_gain", "multiplier_value", "parse_day",
           "signed_quantity"]
