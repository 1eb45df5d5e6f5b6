"""Look up a named query function in the library by its name."""

from __future__ import annotations

from petrolake.models import rate_model, screenout_model
from petrolake.plans import design_queries, landing_queries, stream_queries

_MODULES = (landing_queries, design_queries, stream_queries, screenout_model, rate_model)


def query(name: str):
    for module in _MODULES:
        f = getattr(module, name, None)
        if callable(f) and getattr(f, "__module__", None) == module.__name__:
            return f
    raise KeyError(name)
