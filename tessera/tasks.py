"""Making library code that runs inside Python tasks available to executors.

Functions handed to ``mapInPandas``, ``applyInPandas`` or ``mapInArrow`` are
pickled on the driver.  A module registered here is pickled by value, so the
executors need only PySpark and the third-party libraries, not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the named module's functions by value when they go to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
