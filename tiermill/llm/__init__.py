"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Both are nullable, and
duplicate rows are allowed. Operators that add columns overwrite existing columns of the same name
and preserve all others. Empty input produces empty output.

Operators that compare documents run Spark jobs eagerly and materialize their results in the
scratch directory (see :mod:`tiermill.scratch`), so the results survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
