"""Friend-of-friend recommendations on Spark.

The top-level API covers the main workflow, from files or tables to ranked, scored recommendations.
See the subpackages for other rankings, reports, persisted tables, streams and models.
"""

from mutuals.jobs.calculations import CalculationStore
from mutuals.jobs.files import recommend_from_files
from mutuals.operators.links import links_of
from mutuals.operators.recommend import recommend
from mutuals.operators.scoring import score_pairs
from mutuals.reading import Reading
from mutuals.sources.scratch import scratch_block
from mutuals.sources.text import (
    MalformedLineError,
    format_results,
    read_friend_file,
    read_profile_file,
)

__all__ = [
    "CalculationStore",
    "MalformedLineError",
    "Reading",
    "format_results",
    "links_of",
    "read_friend_file",
    "read_profile_file",
    "recommend",
    "recommend_from_files",
    "score_pairs",
    "scratch_block",
]
