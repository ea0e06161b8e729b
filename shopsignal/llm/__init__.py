"""Text corpus preprocessing for language model training.

Filtering: :mod:`.toxicity`, :mod:`.language_id`.
Deduplication: :mod:`.fingerprints`, :mod:`.line_dedup`, :mod:`.jaccard_join`,
:mod:`.embedding_dedup`.
Tokenization: :mod:`.piece_codec`, :mod:`.token_counts`.
Layout: :mod:`.packing`, :mod:`.sharding`.

:mod:`.queries` applies each operator to a directory of tables. The rest of the library does not
depend on this package.
"""

from pyspark import cloudpickle

import shopsignal

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(shopsignal)
