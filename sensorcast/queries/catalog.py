"""Catalog mapping query names to their functions."""

import inspect

from sensorcast.queries import (
    daily,
    exploration,
    feeds,
    governance,
    loads,
    modelling,
    serving,
    stored_models,
    streams,
)

QUERIES = {
    name: function
    for module in (
        feeds,
        loads,
        daily,
        exploration,
        modelling,
        governance,
        stored_models,
        serving,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
