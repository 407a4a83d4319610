"""Validate and execute metric requests defined in YAML files or tables."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, fields
from functools import cache, partial
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit, struct, to_json

from starmetrics.functions.sql import literal, quoted
from starmetrics.healthcare import star as healthcare
from starmetrics.operators.aggregates import union_all
from starmetrics.operators.ranking import SortOrder, with_global_rank
from starmetrics.operators.slicers import Selections
from starmetrics.plans.definitions import define_model, load_model, read_yaml
from starmetrics.plans.model import Model, ModelError, RequestError
from starmetrics.plans.view import MetricView
from starmetrics.retail import star as retail
from starmetrics.scratch import materialize
from starmetrics.sources.files import SharedPath
from starmetrics.sources.tables import Tables, inline_table

BUNDLED_MODELS: Mapping[str, Model] = {
    model.name: model
    for model in (
        retail.SALES_MODEL,
        retail.SALES_FULL_MODEL,
        retail.SUPPORT_MODEL,
        retail.BACKLOG_MODEL,
        healthcare.LEDGER_MODEL,
    )
}

# Tables of user-defined models and requests, and the default requests used as a fallback.
STORED_MODELS = "metric_models"
STORED_REQUESTS = "metric_requests"
STANDING_REQUESTS = files(__package__) / "standing_requests.yaml"

_MAX_CONCURRENT_REQUESTS = 4
# SQLSTATE class for data exceptions, such as a failed cast.
_DATA_EXCEPTION_SQLSTATE_CLASS = "22"
_RESULT_COLUMNS = {
    "request": "string",
    "position": "bigint",
    "dimensions": "string",
    "measure": "string",
    "value": "string",
    "value_type": "string",
    "refusal": "string",
}


@dataclass(frozen=True)
class Request:
    """A query for a model's measures by dimension. ``dimensions`` derives extra dimensions from the model's."""

    model: str
    name: str = ""
    measures: Sequence[str] = field(default_factory=list)
    by: Sequence[str] = field(default_factory=list)
    dimensions: Mapping[str, str] = field(default_factory=dict)
    where: str = "TRUE"
    slice: Selections = field(default_factory=dict)
    order_by: SortOrder = field(default_factory=dict)

    @classmethod
    def parse(cls, entry: object) -> Self:
        """Validate a YAML entry and parse it into a request."""
        if not isinstance(entry, Mapping) or "model" not in entry:
            raise RequestError("a request must be a mapping that names its model")
        defaults = cls(model="")
        for key, value in entry.items():
            if key not in {f.name for f in fields(cls)}:
                raise RequestError(f"a request has no key {key!r}")
            if not isinstance(value, expected_type := type(getattr(defaults, key))):
                raise RequestError(f"{key!r} must be a {expected_type.__name__}")
            items = (
                [*value, *value.values()]
                if key in ("dimensions", "order_by")
                else value
            )
            if not all(isinstance(item, str) for item in items):
                raise RequestError(f"{key!r} must hold text")
        return cls(**entry)

    def narrow(self, view: MetricView) -> MetricView:
        """Apply this request's derived dimensions and filters to the view."""
        return (
            view.with_dimensions(**self.dimensions).where(self.where).slice(self.slice)
        )


# Lazily loads and validates a request and its model.
_RequestLoader = Callable[[], tuple[Request, MetricView]]


def all_tables(
    spark: SparkSession, data_dir: str, groups: Collection[str] = ()
) -> Tables:
    """Return both star schemas with their calendars, views and masks, plus any other tables in ``data_dir``."""
    return Tables(spark, data_dir, (*retail.RELATIONS, *healthcare.RELATIONS), groups)


def open_model(tables: Tables, name: str, folder: Traversable = Path()) -> MetricView:
    """Return a view of a bundled model, or load the model file ``name`` and validate it against the tables."""
    if name in BUNDLED_MODELS:
        return MetricView(BUNDLED_MODELS[name], tables)
    if not (folder / name).is_file():
        raise ModelError(
            f"{name!r} is neither a file nor one of: {', '.join(BUNDLED_MODELS)}"
        )
    view = MetricView(load_model(folder / name), tables)
    view.validate()
    return view


def metric_model_requests(
    spark: SparkSession,
    data_dir: str,
    requests: str | None = None,
    groups: Collection[str] = (),
) -> DataFrame:
    """Run metric requests and return long-format results with one row per request, group and measure.

    Requests come from the first available source: the YAML file ``requests``, the requests table in ``data_dir``
    (each run with its own caller's groups), or the bundled defaults. ``dimensions`` holds the grouping values as
    JSON, ``position`` is the group's rank in a sorted request, and ``value`` is a lossless string representation
    of a ``value_type`` value. An invalid request or model definition does not affect other requests: it produces
    a single row with the error message in ``refusal``.
    """
    if (
        not requests
        and SharedPath(
            spark, all_tables(spark, data_dir).path(STORED_REQUESTS)
        ).exists()
    ):
        named_loaders = list(_read_stored_requests(spark, data_dir))
    else:
        path = Path(requests) if requests else STANDING_REQUESTS
        named_loaders = list(
            _read_yaml_requests(all_tables(spark, data_dir, groups), path)
        )
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        run_request = inheritable_thread_target(spark)(
            lambda args: _run_request_or_error(spark, *args)
        )
        return union_all(
            [
                inline_table(spark, _RESULT_COLUMNS, []),
                *pool.map(run_request, named_loaders),
            ]
        )


def _read_yaml_requests(
    tables: Tables, path: Traversable
) -> Iterator[tuple[str, _RequestLoader]]:
    def load_request(entry: object) -> tuple[Request, MetricView]:
        request = Request.parse(entry)
        return request, get_view(request.model)

    get_view = cache(partial(open_model, tables, folder=path.parent))
    for index, entry in enumerate(read_yaml(path, list), start=1):
        yield str(
            entry.get("name", index) if isinstance(entry, Mapping) else index
        ), partial(load_request, entry)


def _read_stored_requests(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, _RequestLoader]]:
    """Yield an id and loader per stored request. Both tables are hand-written, so small enough to collect."""
    get_tables = cache(partial(all_tables, spark, data_dir))
    definitions = {row.model_id: row for row in get_tables(())[STORED_MODELS].collect()}

    @cache
    def get_validated_model(model_id: int) -> Model:
        if model_id not in definitions:
            raise RequestError(f"there is no model {model_id}")
        model = define_model(_row_to_model_definition(definitions[model_id]))
        MetricView(model, get_tables(())).validate()
        return model

    def load_request(row: Row) -> tuple[Request, MetricView]:
        sort_order = {
            key and key.term: "desc" if key and key.descending else "asc"
            for key in row.order_by or []
        }
        entry = {
            "by": row.dimensions,
            "measures": row.measures,
            "where": row.where_expr,
            "order_by": sort_order,
        }
        request = Request.parse({"model": str(row.model_id)} | _drop_none_values(entry))
        return request, MetricView(
            get_validated_model(row.model_id),
            get_tables(tuple(row.caller_groups or ())),
        )

    for row in get_tables(())[STORED_REQUESTS].collect():
        yield str(row.request_id), partial(load_request, row)


def _row_to_model_definition(row: Row) -> dict:
    record = row.asDict(recursive=True)
    joins = [
        join and {**join, "using": [join["key_column"]], "key_column": None}
        for join in record["joins"] or []
    ]
    sections = {
        "joins": joins,
        "dimensions": record["dimensions"],
        "measures": record["measures"],
    }
    entries = {
        key: [entry and _drop_none_values(entry) for entry in values or []]
        for key, values in sections.items()
    }
    return {"name": f"model {row.model_id}", "source": row.source, **entries}


def _drop_none_values(entry: Mapping) -> dict:
    return {key: value for key, value in entry.items() if value is not None}


def _run_request_or_error(
    spark: SparkSession, name: str, load_request: _RequestLoader
) -> DataFrame:
    """Return a request's results or an error row. Each request is materialized separately to isolate data errors."""
    try:
        return _to_long_format(name, *load_request())
    except (ModelError, RequestError) as error:
        error_message = str(error)
    except PySparkException as error:
        if not isinstance(error, AnalysisException) and not (
            error.getSqlState() or ""
        ).startswith(_DATA_EXCEPTION_SQLSTATE_CLASS):
            raise
        error_message = str(error).strip().splitlines()[0]
    return inline_table(
        spark, _RESULT_COLUMNS, [(name, None, None, None, None, None, error_message)]
    )


def _to_long_format(name: str, request: Request, view: MetricView) -> DataFrame:
    view = request.narrow(view)
    sort_order = view.sort_order(request.order_by, [*request.by, *request.measures])
    result_df = materialize(view.query(request.measures, request.by))
    group_keys = result_df.columns[: len(request.by)]
    measure_dtypes = result_df.dtypes[len(request.by) :]
    if sort_order:
        result_df = with_global_rank(result_df, sort_order, "_position")

    structs = [
        f"({literal(col)}, CAST({quoted(col)} AS STRING), {literal(dtype)})"
        for col, dtype in measure_dtypes
    ]
    return result_df.select(
        lit(name).alias("request"),
        expr("_position" if sort_order else "NULL").alias("position"),
        to_json(struct(*map(quoted, group_keys)), {"ignoreNullFields": "false"}).alias(
            "dimensions"
        ),
        expr(
            f"inline(array({', '.join(structs) or '(NULL, NULL, NULL)'})) AS (measure, value, value_type)"
        ),
    )
