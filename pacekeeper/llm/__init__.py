"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Unlike the pacing jobs, most of its operators
run numpy or Arrow code inside tasks. That code is pickled by value and shipped with the tasks, so
executors need the third-party dependencies but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
