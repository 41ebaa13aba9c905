"""Job discovery and lookup of the reference SQL that defines each job's expected output."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse import plans

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return public functions under ``tillhouse.plans`` that take ``(spark, source_dir, ...)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "source_dir"]:
                jobs[name] = function
    return jobs


def summary(job: Job) -> str:
    """Return the first line of the job's docstring, without inline code markup."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def expected_sql(job: Job) -> str | None:
    """Return the job's reference DuckDB query over views named after the source tables, or None if it has none.

    The query is read from ``<job name>.sql`` next to the job's module and may use relations from ``clean_sources.sql``.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    shared_sql = (
        Path(plans.__file__).with_name("clean_sources.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
