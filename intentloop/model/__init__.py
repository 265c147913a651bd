"""The intent classifier: TF-IDF features and a multinomial logistic regression."""

from pyspark import cloudpickle

from intentloop.model import kernels

# Pickle the kernels by value so executors need only NumPy and Arrow, not this library.
cloudpickle.register_pickle_by_value(kernels)
