"""Ship this library's worker-side Python code inside the tasks themselves.

Functions that run on Python workers (``mapInPandas``, grouped state, UDFs)
are normally pickled by reference, so every executor would need the package
installed. Modules that define such functions register themselves to be
pickled by value: the task carries the code, and executors need only the
third-party libraries (pandas, the codec libraries).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
