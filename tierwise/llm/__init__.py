"""Text corpus preparation for language model training: filter, deduplicate, mix, tokenize, shard.

Nothing else in the library depends on this subpackage. It requires ``xxhash``, ``zstandard``,
``tokenizers`` and ``sentencepiece`` on the executors.
"""

from tierwise.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
