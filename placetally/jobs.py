"""Job discovery and execution. A job is any public function that takes ``(spark, source)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placetally.presets import Preset
from placetally.sources.register import Register
from placetally.sources.sinks import overwrite_catalog_table

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "learning",
    "linkage",
    "maintenance",
    "plans",
    "quality",
    "reports",
    "steps",
)


def find_jobs() -> dict[str, Job]:
    """Return the register's jobs keyed by name, in package order."""
    jobs = {}
    for package in (
        importlib.import_module(f"placetally.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, value in vars(importlib.import_module(module_info.name)).items():
                if _is_job(value) and value.__module__ == module_info.name:
                    jobs[name] = value
    return jobs


def open_register(
    spark: SparkSession, tables: str | Mapping[str, str], preset: Preset | None = None
) -> Register:
    """Open the register from a folder or catalog tables, with optional preset lookup tables."""
    open_tables = (
        Register.from_folder if isinstance(tables, str) else Register.from_catalog
    )
    register = open_tables(spark, tables)
    return register.with_tables(**preset.tables(spark)) if preset else register


def run_job(
    spark: SparkSession,
    name: str,
    tables: str | Mapping[str, str],
    *,
    preset: Preset | None = None,
    run_date: date | None = None,
    to_table: str | None = None,
    **options: object,
) -> DataFrame:
    """Run a job by name, optionally overwriting ``to_table`` with the result.

    ``run_date`` defaults to today. The target table is left unchanged if a source is missing,
    lacks a column or has a type mismatch.
    """
    job = find_jobs()[name]
    if "run_date" in inspect.signature(job).parameters:
        options["run_date"] = run_date
    result = job(spark, open_register(spark, tables, preset), **options)
    return overwrite_catalog_table(result, to_table) if to_table else result


def _is_job(value: object) -> bool:
    return (
        inspect.isfunction(value)
        and not value.__name__.startswith("_")
        and list(inspect.signature(value).parameters)[:2] == ["spark", "source"]
    )
