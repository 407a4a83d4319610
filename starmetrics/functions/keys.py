"""Deterministic synthetic values derived only from a row's key.

No randomness is used, so a key maps to the same value across task retries, reruns and clusters.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import date_add, get, lit, pmod, when


def key_modulo(
    key: Column, modulus: int, multiplier: int = 1, offset: int = 0
) -> Column:
    """Return the non-negative ``(multiplier * key + offset) mod modulus`` without overflowing on large keys."""
    remainder = key.cast("bigint") % modulus
    return pmod(remainder * multiplier + offset, lit(modulus)).cast("int")


def first_match(rules: Iterable[tuple[Column, object]], default: object) -> Column:
    """Return the value of the first matching (condition, value) rule. Null conditions are treated as false."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def choose_by_divisor(
    key: Column, values: Mapping[int, object], default: object
) -> Column:
    """Return the value mapped to the first divisor that evenly divides the key."""
    return first_match(
        ((key % divisor == 0, value) for divisor, value in values.items()), default
    )


def weighted_choice(
    key: Column, weights: Mapping[object, int], multiplier: int = 1
) -> Column:
    """Choose a value by key, distributing consecutive keys in proportion to the weights.

    A multiplier that is coprime with the total weight permutes the values without changing the distribution.
    """
    *values, last_value = weights
    *upper_bounds, total_weight = accumulate(weights.values())
    bucket = key_modulo(key, total_weight, multiplier)
    return first_match(
        ((bucket < bound, value) for bound, value in zip(upper_bounds, values)),
        last_value,
    )


def cyclic_choice(key: Column, values: Sequence[object]) -> Column:
    """Assign values round-robin by key, with key 0 mapping to the first value."""
    return get(lit(list(values)), key_modulo(key, len(values)))


def cyclic_date(
    key: Column, start_date: date, days: int, multiplier: int = 1
) -> Column:
    """Return ``start_date`` plus ``multiplier`` days per key, wrapping around after ``days`` days."""
    return date_add(lit(start_date), key_modulo(key, days, multiplier))
