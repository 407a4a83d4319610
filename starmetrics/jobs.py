"""Registry of jobs and reports that can be run by name, and the reference SQL for their expected results."""

import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from importlib import import_module
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from starmetrics import adhoc, audits, finance, healthcare, retail

Job = Callable[..., DataFrame]


def is_job(member: object) -> bool:
    """Return whether ``member`` is a public function with the signature ``(spark, data_dir, ...) -> DataFrame``."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _find_jobs() -> Iterator[tuple[str, Job]]:
    for package in retail, healthcare, finance, audits, adhoc:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield from inspect.getmembers(import_module(module.name), is_job)


JOBS: dict[str, Job] = dict(_find_jobs())


def expected_sql(job: Job) -> str | None:
    """Return the DuckDB query that computes the job's expected result from the input tables, if there is one.

    The query is read from ``sql/<job>.sql`` in the job's package. Each ``{name}`` expands to ``sql/<name>.sql``.
    """
    package = inspect.getmodule(job).__package__
    if not package:
        return None
    folder = files(package) / "sql"
    return (
        _expand_sql_template(folder, job.__name__)
        if (folder / f"{job.__name__}.sql").is_file()
        else None
    )


def _expand_sql_template(folder: Traversable, name: str) -> str:
    template = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{_expand_sql_template(folder, match[1])})",
        template,
    )
