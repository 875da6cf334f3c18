"""Text corpus preprocessing for language model training.

Every operator takes and returns DataFrames. Documents have a ``text`` column and, where a unique
key is needed, an integer ``doc_id``. An output column overwrites an input column of the same name;
other input columns have no effect. ``queries`` applies each operator to a data directory.

Texts are never truncated, so task memory also scales with the longest one. Empty input gives an
empty result with the usual schema. If ``spark.sql.execution.arrow.maxBytesPerBatch`` is unset in
the session, the operators set it to 8 MB, as a task holds several off-heap copies of each batch.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
