"""Registry of queries by name, used by the CLI. Each query takes a Spark session and a data directory."""

from inspect import getmembers, isfunction

from tillhouse.incremental import queries as incremental
from tillhouse.jobs import queries as jobs
from tillhouse.models import queries as models
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming
from tillhouse.upkeep import queries as upkeep

QUERIES = {
    name: function
    for module in (jobs, incremental, streaming, upkeep, quality, reports, models)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
