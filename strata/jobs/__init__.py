"""Job entry points: each takes a session and a feed folder and returns a DataFrame.

``catalog()`` lists every job by name, for tools that run jobs by name.
"""

from __future__ import annotations

import importlib
import inspect

MODULES = ("layers", "reports", "people", "quality", "ingest", "baskets", "history")


def catalog() -> dict:
    """Every public job function of the job modules, by name."""
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(f"strata.jobs.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[fname] = fn
    return jobs
