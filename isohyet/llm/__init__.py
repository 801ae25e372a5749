"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. They read only the columns they
reference, so extra columns have no effect. If an output column has the same name as a passthrough column
(``keep``), the output column replaces it. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so that executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
