"""Look up a dataset job (a function of a Spark session and a data folder) by its query name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from examflow.plans import analysis, cleaning, cleaning_steps, extraction, modelling, preparation, reporting
from examflow.streaming import clean_stream, extract_stream, session_stream

_MODULES = (extraction, preparation, cleaning_steps, reporting, cleaning, analysis, modelling, extract_stream, clean_stream, session_stream)

# Jobs whose function name differs from the query name.
_RENAMED = {
    "attrition_ledger": cleaning.attrition_ledger_job,
    "rejects_log": cleaning.rejects_log_job,
    "omission_ledger": cleaning.omission_ledger_job,
}


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job registered under ``name``."""
    if name in _RENAMED:
        return _RENAMED[name]
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise KeyError(f"no job named {name!r}")
