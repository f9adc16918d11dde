"""Operators that prepare a text corpus for training language models. The rest of the library does not depend on them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator reads only the columns it specifies,
so other columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
