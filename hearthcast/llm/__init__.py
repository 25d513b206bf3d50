"""Prepare text corpora for language-model training: filter, deduplicate, redact, format and tokenize.

Document operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless
of name. They return one row per input row, so empty input produces an empty result. Null text is
treated as an empty string, and null or duplicate ``doc_id`` values pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
