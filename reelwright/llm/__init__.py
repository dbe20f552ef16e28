"""Text preparation for language-model training: extraction, filtering, deduplication, mixing, tokenization and search.

Nothing else in the library depends on this package.
"""

from reelwright.operators import columns
from reelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(columns.__name__)
