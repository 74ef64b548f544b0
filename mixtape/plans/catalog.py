"""Every job by name, for runners and command-line use."""

from __future__ import annotations

import inspect
from types import ModuleType

from mixtape.plans import analytics, files, preparation, producers, rankings, streams, writers


def _jobs(module: ModuleType) -> dict:
    """Public functions of a module that can be called with a session and a folder of tables alone."""
    found = {}
    for name, job in vars(module).items():
        if name.startswith("_") or not inspect.isfunction(job) or job.__module__ != module.__name__:
            continue
        parameters = list(inspect.signature(job).parameters.values())
        if [p.name for p in parameters[:2]] == ["spark", "tables_dir"] and all(p.default is not p.empty for p in parameters[2:]):
            found[name] = job
    return found


JOBS = {name: job for module in (rankings, streams, files, preparation, producers, writers, analytics) for name, job in _jobs(module).items()}
