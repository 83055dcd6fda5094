"""Serialization of the few Python functions that run on executors."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors can run its functions without this package installed.

    Those functions may use constants from other modules of the package, but not their functions or classes.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
