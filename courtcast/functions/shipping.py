"""Ship executor-side Python helpers with the task instead of requiring the package on executors."""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value when Spark sends them to Python workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
