"""Ship UDF-defining modules to Python workers by value.

Workers then run the library's pandas UDFs without the package being
installed on every executor or importable from the workers' working folder.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
