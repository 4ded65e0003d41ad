"""Operators that turn raw documents and conversations into training data for language models.

A document DataFrame has doc_id and text columns, and may have any others. Functions named
``with_...`` return every input row with result columns added; an input column with the same name
as a result is replaced, and all others pass through. Functions named ``drop_...`` apply a filter
and return only the input columns. Empty input produces empty output.

The rest of shelfpulse does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors only need the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
