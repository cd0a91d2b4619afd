"""Rule sets for ranking and scoring suggestions."""

from enum import Enum


class Reading(str, Enum):
    """The ranking and scoring rule set used by a job.

    ``DOCUMENTED`` ranks by distinct mutual friend count, compares the user's gender with the
    candidate's, rewards age gaps of up to and including ten years, and rounds scores to one
    decimal place.

    ``AS_CODED`` is the legacy rule set, retained to reproduce older result files. It ranks by the
    sum of mutual friend IDs, does not deduplicate links when building paths, compares the user's
    age with the candidate's gender, penalises a ten-year age gap, and does not round scores.
    """

    DOCUMENTED = "documented"
    AS_CODED = "as_coded"
