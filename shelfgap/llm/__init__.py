"""Operators that turn a table of documents into training data for a language model.

Except for the conversation trie, all operators read only ``doc_id`` and ``text`` and ignore other
columns, regardless of their names. Null text is treated as empty, long texts are never truncated,
and an empty input produces an empty output. Operators that evaluate each text independently return
one row per input row. Those that compare content across documents first make ``doc_id`` unique
with ``deduplicate_by_doc_id``.

Nothing else in the package imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
