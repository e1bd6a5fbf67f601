"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from slotwright.queries import (
    allocation,
    checks,
    competition,
    drafts,
    estimates,
    files,
    history,
    jobs,
    model,
    packaging,
    preparation,
    streams,
)

QUERY_MODULES = (
    jobs,
    files,
    preparation,
    model,
    allocation,
    drafts,
    packaging,
    checks,
    competition,
    history,
    streams,
    estimates,
)

QUERIES: dict[str, Callable] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
