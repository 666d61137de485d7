"""Training data preparation from raw text: filtering, deduplication, mixing and tokenization.

Nothing else in chartfold depends on this subpackage.
"""

from chartfold.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
