"""Text corpus preparation for language model training: filtering, scoring, deduplication, mixing and encoding.

This subpackage uses the library's shared helpers. Nothing else in the library depends on it.
"""

from settlemill.shipping import pickle_module_by_value

pickle_module_by_value(__name__)
