"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other
columns are not read and may have any name. Operators that filter documents pass all columns through unchanged.
Null text is treated as empty, text is never truncated, and empty input produces empty output.
Documents are identified by the composite key ``(doc_id, text)``: null is a valid id, rows with the same id but
different text are distinct documents, and rows that match on both are duplicates.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
