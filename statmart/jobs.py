"""Registry of all jobs, keyed by name.

A job is a function that takes `spark` and `source` and returns a DataFrame. Any other parameters are optional.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from statmart.analysis import (
    adhoc,
    audits,
    industries,
    listings,
    profiles,
    regional,
    revisions,
    sketches,
    violations,
)
from statmart.dashboards import allocations, custom, economic
from statmart.estimation import deprivation, employment, forecast, residents, typology
from statmart.plans import builds, checks, incremental, marts, publishing, views
from statmart.streaming import census, gazette

Job = Callable[..., DataFrame]

_MODULES = (
    *(builds, views, marts, checks, publishing, incremental),
    *(economic, allocations, custom),
    *(
        profiles,
        violations,
        audits,
        revisions,
        listings,
        adhoc,
        regional,
        industries,
        sketches,
    ),
    *(residents, typology, deprivation, employment, forecast),
    *(gazette, census),
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` whose first two parameters are `spark` and `source`."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in discover_jobs(module).items()
}
