"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crankline.queries import (
    checks,
    health,
    ingest,
    learning,
    live,
    reporting,
    service,
    storage,
    training,
    usage,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        ingest,
        live,
        reporting,
        service,
        storage,
        checks,
        health,
        training,
        usage,
        learning,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
