"""Operators that turn raw text into training data for language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
