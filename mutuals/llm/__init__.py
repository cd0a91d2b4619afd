"""Text corpus preprocessing for language model training.

The rest of the library does not depend on this package. Its task code is pickled by value, so
executors need its third-party dependencies but do not need the package itself installed.
"""

from mutuals.sources.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
