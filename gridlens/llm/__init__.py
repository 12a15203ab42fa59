"""Preparing text corpora for language-model training.

Operators over a ``documents`` table (``doc_id, text, lang, source, n_chars``)
and a ``pages`` table (``page_id, url, html``). ``jobs`` applies each of them
to a folder of tables. Nothing else in gridlens imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job that uses them, so executors
# do not need gridlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
