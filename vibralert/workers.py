"""Making the library available to Python workers.

Executors may not have this package installed.  Functions and classes of the
package are therefore pickled by value when Spark ships Python work (lookups,
delivery), so workers need only Python, pandas and PyArrow.
"""

import sys

_shipped = set()


def ship_library(spark, *extra_modules) -> None:
    """Pickle this package (and ``extra_modules``) by value for Python tasks."""
    from pyspark import cloudpickle

    for module in (sys.modules["vibralert"],) + tuple(extra_modules):
        if module.__name__ not in _shipped:
            cloudpickle.register_pickle_by_value(module)
            _shipped.add(module.__name__)
