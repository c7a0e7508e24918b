"""Training data preparation for language models: filter, deduplicate, mix, pack and write.

Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as empty, and
words are delimited by ASCII whitespace. Invalid UTF-8 bytes are deduplicated and passed through
unchanged; classifiers, tokenizers and transcripts decode them as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
