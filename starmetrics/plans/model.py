"""A metric model: a source table, its lookup joins, and the dimensions and measures defined over them."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmetrics.functions.formats import NumberFormat
from starmetrics.functions.sql import extract_identifiers, quoted
from starmetrics.operators.aggregates import Aggregate

# Alias of the model's source table, used in expressions to qualify ambiguous column names.
SOURCE_ALIAS = "source"


class ModelError(ValueError):
    """Raised when a metric definition is invalid."""


class RequestError(ValueError):
    """Raised when the model cannot satisfy a request."""


@dataclass(frozen=True)
class Join:
    """A many-to-one lookup join. Expressions reference its columns as ``name.column``.

    It is a left join, so totals do not depend on which dimensions are requested.
    """

    name: str
    source: str
    using: tuple[str, ...] = ()
    on: str = ""


@dataclass(frozen=True, kw_only=True)
class Field:
    name: str
    display_name: str
    comment: str = ""
    synonyms: tuple[str, ...] = ()

    @property
    def metadata(self) -> dict:
        """Column metadata attached to the result schema for reporting tools."""
        attributes = {
            "display_name": self.display_name,
            "comment": self.comment,
            "synonyms": self.synonyms,
        }
        return {key: value for key, value in attributes.items() if value}


@dataclass(frozen=True, kw_only=True)
class Dimension(Field):
    """A row-level SQL expression to group or filter by.

    For a calendar period such as a year, ``period_of`` is the source date column and ``period_sql`` computes
    the period from ``_day``. A filter on the dimension then also restricts the dates that are scanned.
    """

    expr: str
    period_of: str = ""
    period_sql: str = ""


@dataclass(frozen=True, kw_only=True)
class Measure(Field):
    """A metric computed at any requested grain by applying ``formula`` to the base aggregates in ``parts``.

    ``exact_formula`` computes the same value without floating point, for rounding on display.
    """

    parts: tuple[Aggregate, ...]
    formula: str
    exact_formula: str
    format: NumberFormat | None = None

    @property
    def additive(self) -> bool:
        """Whether the measure can be rolled up to a coarser grain by summing."""
        return self.formula == quoted(self.parts[0].name) and self.parts[0].additive

    @property
    def metadata(self) -> dict:
        return super().metadata | (
            {"format": asdict(self.format)} if self.format else {}
        )

    def column(self) -> Column:
        """Return a column that computes the measure from its base aggregate columns."""
        return F.expr(self.formula).alias(self.name, metadata=self.metadata)


def get_base_aggregates(measures: Iterable[Measure]) -> list[Aggregate]:
    """Return the deduplicated base aggregates of the measures."""
    return list(dict.fromkeys(agg for measure in measures for agg in measure.parts))


def split_aggregates(
    measures: Iterable[Measure],
) -> tuple[list[Aggregate], list[Aggregate]]:
    """Split the base aggregates into mergeable aggregates and distinct counts. Raises ``RequestError`` for others."""
    aggregates = get_base_aggregates(measures)
    for agg in aggregates:
        if not (agg.mergeable or agg.distinct):
            raise RequestError(
                f"{agg.name!r} is a free SQL aggregate, which cannot be accumulated"
            )
    return [agg for agg in aggregates if agg.mergeable], [
        agg for agg in aggregates if agg.distinct
    ]


@dataclass(frozen=True)
class Model:
    name: str
    source: str
    joins: tuple[Join, ...] = ()
    dimensions: tuple[Dimension, ...] = ()
    measures: tuple[Measure, ...] = ()
    comment: str = ""

    def __post_init__(self) -> None:
        field_names = [field.name for field in self.fields]
        for names in field_names, [SOURCE_ALIAS, *(join.name for join in self.joins)]:
            duplicates = [
                name
                for name, count in Counter(map(str.lower, names)).items()
                if count > 1
            ]
            if duplicates:
                raise ModelError(
                    f"{self.name} uses the name {duplicates[0]!r} more than once"
                )

    @property
    def fields(self) -> tuple[Field, ...]:
        return (*self.dimensions, *self.measures)

    @property
    def measure_names(self) -> list[str]:
        return [measure.name for measure in self.measures]

    def field(self, term: str) -> Field:
        """Resolve ``term`` to a field, ignoring case: by name first, then by display name or synonym."""
        normalized_term = term.casefold()
        matches = [
            field for field in self.fields if field.name.casefold() == normalized_term
        ] or [
            field
            for field in self.fields
            if normalized_term
            in map(str.casefold, (field.display_name, *field.synonyms))
        ]
        if not matches:
            available_fields = ", ".join(field.name for field in self.fields)
            raise RequestError(
                f"{term!r} names no field of {self.name}, which has: {available_fields}"
            )
        if len(matches) > 1:
            raise RequestError(
                f"{term!r} could mean {' or '.join(field.name for field in matches)}"
            )
        return matches[0]

    @property
    def terms(self) -> set[str]:
        """All field names, display names and synonyms, in lowercase."""
        return {
            term.lower()
            for field in self.fields
            for term in (field.name, field.display_name, *field.synonyms)
        }

    def dimension(self, term: str) -> Dimension:
        field = self.field(term)
        if not isinstance(field, Dimension):
            raise RequestError(
                f"{term!r} is a measure; only dimensions can group or filter"
            )
        return field

    def measure(self, term: str) -> Measure:
        field = self.field(term)
        if not isinstance(field, Measure):
            raise RequestError(f"{term!r} is a dimension, not a measure")
        return field

    def measures_named(self, terms: Iterable[str]) -> list[Measure]:
        return [self.measure(term) for term in terms]

    def joins_behind(self, expressions: Iterable[str]) -> tuple[Join, ...]:
        """Return the joins that the expressions require, directly or through another join's condition."""
        identifiers = extract_identifiers(expressions)
        for join in reversed(self.joins):
            if join.name.lower() in identifiers:
                identifiers |= extract_identifiers([join.on])
        return tuple(join for join in self.joins if join.name.lower() in identifiers)
