"""Shipping Python code that runs inside Spark tasks.

Functions handed to ``mapInPandas`` or stateful streaming operators are
pickled by value when their module is registered here, so executors need no
installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
