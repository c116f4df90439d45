"""Prepare text corpora for language-model training: archiving, filtering, deduplication and packing.

All operators handle edge cases the same way, unless their docstring says otherwise:

- A corpus is a DataFrame with `doc_id` and `text`. Other columns are never read, so their names cannot collide.
- Null text is treated as empty. Rows with a null id cannot be referenced and are dropped.
- Rows that share an id are treated as duplicates of one document.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the functions of all submodules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
