"""Ready-made reports and jobs over a folder of tables; each is a function of
``(spark, data_dir)`` returning a DataFrame.  :func:`catalog` lists them by name."""

from __future__ import annotations

from collections.abc import Callable


def catalog() -> dict[str, Callable]:
    """Every report and job by name."""
    import inspect

    from ledgerlink.plans import accounts, logs, quality

    found: dict[str, Callable] = {}
    for module in (accounts, quality, logs,):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                found.setdefault(name, fn)
    return found
