"""Reference SQL for each job that has one, read from the constant with the uppercased job name."""

from importlib import import_module

from driftwatch.jobs import JOBS


def _get_reference_query(job_name: str) -> str | None:
    module = JOBS[job_name].__module__
    sql_module = (
        "driftwatch.streaming.results_sql"
        if ".streaming." in module
        else f"{module}_sql"
    )
    return getattr(import_module(sql_module), job_name.upper(), None)


REFERENCE_QUERIES = {
    name: statement for name in JOBS if (statement := _get_reference_query(name))
}
