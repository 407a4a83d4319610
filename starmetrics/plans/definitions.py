"""Parse metric definitions from YAML files or plain mappings.

A measure is defined by exactly one of these keys:

``sum``, ``count``, ``min``, ``max``, ``mean``, ``count_distinct``, ``approx_distinct``
    A row-level expression to aggregate, with an optional ``where`` filter.
``ratio``
    The names of two measures: numerator and denominator. Division by zero returns null.
``expr``
    Any Spark SQL aggregate expression. It may reference other measures as ``MEASURE(name)``.

A mean or ratio is a double, unless ``type`` specifies a decimal type to round the exact quotient to.

A dimension derived from a source date column can declare a ``period``: the date column (``of``), the calendar
attribute (``is``) and an optional ``fiscal_start_month``. Filters on it are then pushed down to the scan.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from graphlib import CycleError, TopologicalSorter
from importlib.resources.abc import Traversable
from pathlib import Path

import yaml

from starmetrics.functions.dates import calendar_attributes_sql
from starmetrics.functions.formats import NumberFormat
from starmetrics.functions.sql import quoted, may_read_outside_row, replace_identifiers
from starmetrics.operators.aggregates import Aggregate
from starmetrics.plans.model import (
    Dimension,
    Join,
    Measure,
    Model,
    ModelError,
    get_base_aggregates,
)
from starmetrics.sources.tables import TABLE_NAME

_MODEL_KEYS = ("version", "name", "comment", "joins", "dimensions", "measures")
_DESCRIPTION_KEYS = ("display_name", "comment", "synonyms")
_SIMPLE_AGGREGATE_KINDS = ("sum", "count", "min", "max", "count_distinct")
_AGGREGATE_KINDS = (*_SIMPLE_AGGREGATE_KINDS, "mean", "approx_distinct")
_MEASURE_KINDS = (*_AGGREGATE_KINDS, "ratio", "expr")
_PERIODS = (
    "year",
    "fiscal_year",
    "fiscal_year_num",
    "quarter_label",
    "month_year",
    "first_of_month",
)

_MEASURE_CALL = re.compile(r"\bMEASURE\s*\(\s*(?:`([^`]+)`|(\w+))\s*\)", re.IGNORECASE)
# Matches calls to Spark's aggregate functions, grouped by family.
_AGGREGATE_CALL = re.compile(
    r"\b(?:(?:try_)?(?:sum|avg)|(?:min|max)(?:_by)?|count(?:_if)?|mean|median|mode|(?:first|last|any)(?:_value)?"
    r"|some|every|corr|skewness|kurtosis|(?:approx_|percentile|std|var_|variance|covar_|regr_|bool_|collect_)\w*)\s*\(",
    re.IGNORECASE,
)
# An expr that is a single simple aggregate call is equivalent to the keyed form, and can be merged the same way.
_SIMPLE_AGGREGATE_CALL = re.compile(
    r"(?P<kind>sum|count|min|max)\((?P<distinct>distinct\s)?(?!\s*(?:distinct|all)\b)(?P<value>[^(),]+)\)"
    r"(?:\s+filter\s*\(where\s(?P<where>[^()]+)\))?",
    re.IGNORECASE,
)


def load_model(path: str | Traversable) -> Model:
    """Load a model from a YAML file. ``measures_from`` includes the measures of a file in the same directory."""
    path = Path(path) if isinstance(path, str) else path
    definition = {"name": Path(path.name).stem, **read_yaml(path, dict)}
    if "measures_from" in definition:
        shared = read_yaml(path.parent / str(definition.pop("measures_from")), dict)
        definition["measures"] = [
            *_get_list(shared, "measures"),
            *_get_list(definition, "measures"),
        ]
    return define_model(definition)


def define_model(definition: Mapping) -> Model:
    """Build a model from a mapping. Raises ``ModelError`` for malformed or unknown entries."""
    _validate_keys("a model", definition, ["source"], _MODEL_KEYS)
    model = Model(
        name=definition.get("name", definition["source"]),
        source=definition["source"],
        joins=tuple(map(_join, _get_list(definition, "joins"))),
        comment=definition.get("comment", ""),
    )
    return extend_model(
        model, _get_list(definition, "dimensions"), _get_list(definition, "measures")
    )


def extend_model(
    model: Model, dimensions: Iterable[Mapping] = (), measures: Iterable[Mapping] = ()
) -> Model:
    """Return a copy of the model with extra fields, defined as in YAML. New measures may reference any other."""
    entries = list(measures)
    for entry in entries:
        _validate_keys(
            "a measure",
            entry,
            ["name"],
            [*_DESCRIPTION_KEYS, *_MEASURE_KINDS, "where", "type", "format"],
        )
    entries_by_name = {entry["name"].lower(): entry for entry in entries}
    dependencies = {
        name: _get_measure_dependencies(entry)
        for name, entry in entries_by_name.items()
    }
    try:
        resolution_order = list(TopologicalSorter(dependencies).static_order())
    except CycleError as error:
        raise ModelError(
            f"measures are defined in a circle: {' -> '.join(error.args[1])}"
        ) from None

    resolved = {measure.name.lower(): measure for measure in model.measures}
    for name in resolution_order:
        if name in entries_by_name:
            resolved[name] = _parse_measure(entries_by_name[name], resolved)
        elif name not in resolved:
            raise ModelError(
                f"{model.name} refers to a measure {name!r} that it does not define"
            )
    return replace(
        model,
        dimensions=(*model.dimensions, *map(_dimension, dimensions)),
        measures=(
            *model.measures,
            *(resolved[entry["name"].lower()] for entry in entries),
        ),
    )


def read_yaml(path: Traversable, expected_type: type) -> dict | list:
    """Read a YAML file and check that its top-level value is of ``expected_type``."""
    try:
        content = yaml.safe_load(path.read_text(encoding="utf-8"))
    except (OSError, yaml.YAMLError) as error:
        raise ModelError(f"cannot read {path}: {error}") from None
    if not isinstance(content, expected_type):
        raise ModelError(f"{path} does not hold a {expected_type.__name__}")
    return content


def _join(entry: Mapping) -> Join:
    # YAML parses an unquoted `on` key as the boolean true.
    _validate_keys("a join", entry, ["name", "source"], ["using", "on", True])
    using = _get_list(entry, "using")
    on = entry.get("on", entry.get(True, ""))
    if bool(using) == bool(on):
        raise ModelError(f"join {entry['name']!r} needs either 'using' or 'on'")
    return Join(entry["name"], entry["source"], tuple(map(str, using)), str(on or ""))


def _dimension(entry: Mapping) -> Dimension:
    _validate_keys(
        "a dimension", entry, ["name"], [*_DESCRIPTION_KEYS, "expr", "period"]
    )
    dimension = Dimension(
        **_parse_description(entry), expr=str(entry.get("expr", quoted(entry["name"])))
    )
    if (period := entry.get("period")) is None:
        return dimension
    _validate_keys("a period", period, ["of", "is"], ["fiscal_start_month"])
    start_month = period.get("fiscal_start_month", 1)
    if period["is"] not in _PERIODS or start_month not in range(1, 13):
        raise ModelError(
            f"a period is one of {', '.join(_PERIODS)}, in a year that starts in month 1 to 12"
        )
    period_sql = calendar_attributes_sql("_day", start_month)[period["is"]]
    return replace(dimension, period_of=period["of"], period_sql=period_sql)


def _parse_measure(entry: Mapping, resolved: Mapping[str, Measure]) -> Measure:
    name = entry["name"]
    kind = _get_measure_kind(entry)
    expr = str(entry[kind]).strip()
    where = entry.get("where")
    dependencies = [resolved[dep_name] for dep_name in _get_measure_dependencies(entry)]

    if kind == "ratio":
        aggregates = get_base_aggregates(dependencies)
        formula = _quotient_sql(
            [dep.formula for dep in dependencies], entry.get("type", "double")
        )
        exact_formula = _quotient_sql([dep.exact_formula for dep in dependencies])
    elif kind == "mean":
        # A sum and a count can be merged later, and avg() would round a small decimal through a double.
        aggregates = [
            Aggregate(f"{name}__{function}", function, expr, where)
            for function in ("sum", "count")
        ]
        formula = _quotient_sql(
            [quoted(agg.name) for agg in aggregates], entry.get("type", "double")
        )
        exact_formula = _quotient_sql([quoted(agg.name) for agg in aggregates])
    elif kind == "approx_distinct":
        aggregates = [Aggregate(f"{name}__sketch", "sketch", expr, where)]
        formula = exact_formula = f"hll_sketch_estimate({quoted(aggregates[0].name)})"
    elif dependencies and _AGGREGATE_CALL.search(expr):
        # The expression has its own aggregate call, so inline the full SQL of each referenced measure.
        agg_calls = {
            agg.name: f"({agg.call()})" for agg in get_base_aggregates(dependencies)
        }
        inlined_sql = _MEASURE_CALL.sub(
            lambda match: f"({replace_identifiers(resolved[_get_referenced_measure(match)].formula, agg_calls)})",
            expr,
        )
        aggregates = [Aggregate(name, "sql", inlined_sql)]
        formula = exact_formula = quoted(name)
    elif dependencies:
        aggregates = get_base_aggregates(dependencies)
        formula = _MEASURE_CALL.sub(
            lambda match: f"({resolved[_get_referenced_measure(match)].formula})", expr
        )
        exact_formula = _MEASURE_CALL.sub(
            lambda match: f"({resolved[_get_referenced_measure(match)].exact_formula})",
            expr,
        )
    else:
        aggregates = [
            (
                _parse_sql_aggregate(name, expr)
                if kind == "expr"
                else Aggregate(name, kind, expr, where)
            )
        ]
        formula = exact_formula = quoted(name)
    return Measure(
        **_parse_description(entry),
        parts=tuple(aggregates),
        formula=formula,
        exact_formula=exact_formula,
        format=_parse_format(entry),
    )


def _get_measure_kind(entry: Mapping) -> str:
    kinds = [kind for kind in _MEASURE_KINDS if entry.get(kind) is not None]
    if len(kinds) != 1:
        raise ModelError(
            f"measure {entry['name']!r} needs exactly one of: {', '.join(_MEASURE_KINDS)}"
        )
    for option, supported_kinds in ("where", _AGGREGATE_KINDS), (
        "type",
        ("mean", "ratio"),
    ):
        if option in entry and kinds[0] not in supported_kinds:
            raise ModelError(
                f"measure {entry['name']!r} cannot have both {kinds[0]!r} and {option!r}"
            )
    return kinds[0]


def _get_measure_dependencies(entry: Mapping) -> list[str]:
    """Return the lowercase names of the measures that a definition references."""
    if _get_measure_kind(entry) != "ratio":
        return [
            _get_referenced_measure(match)
            for match in _MEASURE_CALL.finditer(str(entry.get("expr", "")))
        ]
    operands = _get_list(entry, "ratio")
    if len(operands) != 2:
        raise ModelError(f"ratio {entry['name']!r} needs a numerator and a denominator")
    return [str(operand).lower() for operand in operands]


def _get_referenced_measure(match: re.Match) -> str:
    return (match[1] or match[2]).lower()


def _parse_sql_aggregate(name: str, expr: str) -> Aggregate:
    match = _SIMPLE_AGGREGATE_CALL.fullmatch(expr)
    kind = match and match["kind"].lower() + ("_distinct" if match["distinct"] else "")
    if kind in _SIMPLE_AGGREGATE_KINDS:
        return Aggregate(
            name,
            kind,
            "1" if match["value"].strip() == "*" else match["value"],
            match["where"],
        )
    return Aggregate(name, "sql", expr)


def _quotient_sql(operands: list[str], data_type: str | None = None) -> str:
    numerator, denominator = operands
    if data_type == "double":
        return f"try_divide(CAST({numerator} AS DOUBLE), {denominator})"
    # Adding a decimal zero avoids floating-point division when both operands are counts.
    exact_sql = f"try_divide({numerator}, {denominator} + 0BD)"
    return f"CAST({exact_sql} AS {data_type})" if data_type else exact_sql


def _parse_format(entry: Mapping) -> NumberFormat | None:
    spec = entry.get("format")
    if spec is None:
        return None
    _validate_keys(
        "a format", spec, ["type"], ["currency_code", "decimal_places", "abbreviation"]
    )
    places = spec.get("decimal_places", 2)
    abbreviation = spec.get("abbreviation", "none")
    if isinstance(places, Mapping) and places.get("type") == "exact":
        places = places.get("places")
    if abbreviation not in ("none", "compact"):
        raise ModelError(
            f"measure {entry['name']!r}: unknown abbreviation {abbreviation!r}"
        )
    try:
        return NumberFormat(
            spec["type"],
            places,
            abbreviation == "compact",
            spec.get("currency_code", "USD"),
        )
    except ValueError as error:
        raise ModelError(f"measure {entry['name']!r}: {error}") from None


def _parse_description(entry: Mapping) -> dict:
    name = entry["name"]
    if name.startswith("_") or "__" in name:
        raise ModelError(f"{name!r}: leading and double underscores are reserved")
    return {
        "name": name,
        "display_name": str(
            entry.get(
                "display_name",
                name.replace("_", " ").title() if name.islower() else name,
            )
        ),
        "comment": str(entry.get("comment", "")),
        "synonyms": tuple(map(str, _get_list(entry, "synonyms"))),
    }


def _get_list(entry: Mapping, key: str) -> list:
    values = entry.get(key) or []
    if not isinstance(values, (list, tuple)):
        raise ModelError(f"{key!r} must be a list, not {values!r}")
    return list(values)


def _validate_keys(
    entry_label: str, entry: object, required: Collection[str], optional: Collection
) -> None:
    if not isinstance(entry, Mapping):
        raise ModelError(f"{entry_label} must be a mapping, not {entry!r}")
    for key in required:
        if not entry.get(key) or not isinstance(entry[key], str):
            raise ModelError(
                f"{entry_label} needs a {key!r} that is text: {dict(entry)}"
            )
    if "source" in required and not TABLE_NAME.fullmatch(entry["source"]):
        raise ModelError(
            f"the source of {entry_label} must be the name of a table, not {entry['source']!r}"
        )
    for key in (*_MEASURE_KINDS, "where", "type", "on", True):
        if "name" in required and may_read_outside_row(str(entry.get(key, ""))):
            raise ModelError(
                f"{entry['name']!r} may read only the model's own tables, and run no subquery or code"
            )
    unknown_keys = [key for key in entry if key not in required and key not in optional]
    if unknown_keys:
        raise ModelError(f"{entry_label} has the unknown key {unknown_keys[0]!r}")
