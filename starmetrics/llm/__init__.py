"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication and tokenisation."""

from pyspark import cloudpickle

import starmetrics

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(starmetrics)
