"""Looking up a ``(spark, root)`` job by query name across the plan modules."""

from freightlens.plans import derivations, operations, quality, reports

MODULES = (reports, quality, derivations, operations)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
