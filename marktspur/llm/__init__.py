"""Operators that prepare web text for training language models.

Each module holds one operator with a general interface over DataFrames; ``jobs`` applies
them to the tables of a folder.  Nothing else in the library imports this subpackage.

The Python code that runs inside tasks travels with them (pickled by value), so executors
need the third-party libraries but not this package.
"""

from pyspark import cloudpickle

from marktspur import llm

cloudpickle.register_pickle_by_value(llm)
