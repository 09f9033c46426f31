"""Prepare text and embeddings as training data for language models.

Documents are rows with ``doc_id`` and ``text``, pages have ``page_id``, ``url`` and ``html``, and
vectors have ``vec_id`` and ``embedding``. Functions that run in tasks are pickled by value, so
executors need NumPy, pandas, PyArrow and the libraries that a module imports, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
