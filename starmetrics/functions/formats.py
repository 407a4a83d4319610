"""Display formats for measures."""

from dataclasses import dataclass
from decimal import Decimal

from starmetrics.functions.sql import case_sql, literal

FORMAT_TYPES = ("currency", "number", "percentage")
CURRENCY_SYMBOLS = {"USD": "$", "EUR": "€", "GBP": "£", "JPY": "¥"}
# Compact notation suffixes, keyed by power of ten.
COMPACT_UNITS = {12: "T", 9: "B", 6: "M", 3: "K"}


@dataclass(frozen=True)
class NumberFormat:
    """Display format for numbers in a report, such as ``$1.25M``, ``1,204`` or ``11.0%``."""

    type: str = "number"
    places: int = 2
    compact: bool = False
    currency_code: str = "USD"

    def __post_init__(self) -> None:
        if self.type not in FORMAT_TYPES:
            raise ValueError(
                f"format type {self.type!r} is not one of {', '.join(FORMAT_TYPES)}"
            )
        if not isinstance(self.places, int) or self.places < 0:
            raise ValueError(f"{self.places!r} is not a number of decimal places")

    def sql(self, value: str) -> str:
        """Return SQL that formats ``value`` as a string, rounding half away from zero and preserving nulls."""
        abs_value = f"abs({value})"
        if self.type == "percentage":
            digits = self._digits_sql(abs_value, -2, "%")
        else:
            units = COMPACT_UNITS if self.compact else {}
            compact_cases = [
                (
                    f"{abs_value} >= {10**power}",
                    self._digits_sql(abs_value, power, suffix),
                )
                for power, suffix in units.items()
            ]
            digits = case_sql(compact_cases, self._digits_sql(abs_value, 0, ""))
        return f"concat(if({value} < 0, '-', ''), {literal(self._symbol)}, {digits})"

    @property
    def _symbol(self) -> str:
        if self.type != "currency":
            return ""
        return CURRENCY_SYMBOLS.get(self.currency_code, f"{self.currency_code} ")

    def _digits_sql(self, abs_value: str, power: int, suffix: str) -> str:
        # Round before scaling so the value is rounded only once; format_number would round half to even.
        scaled = f"round({abs_value}, {self.places - power}) * {literal(Decimal(10) ** -power)}"
        return f"concat(format_number({scaled}, {self.places}), '{suffix}')"
