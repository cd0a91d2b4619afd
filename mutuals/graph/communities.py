"""Community detection on the graph of reciprocal friendships."""

from pyspark.sql import DataFrame

from mutuals.graph.components import assign_group_ids
from mutuals.graph.spreading import commonest
from mutuals.operators.links import to_bidirectional_links, two_way_ties
from mutuals.operators.lists import FriendLists
from mutuals.sources.scratch import LoopState, materialize

_ITERATIONS_PER_CHECKPOINT = 5


def detect_communities(links: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Assign ``community_id`` and ``community_size`` by label propagation (Raghavan et al., 2007).

    Each user starts with a unique label and, in each iteration, adopts the most frequent label among
    their neighbours. Self-loops add the user's own vote to stop labels oscillating between groups.
    """
    edges = to_bidirectional_links(materialize(two_way_ties(links), "two-way-ties"))
    adjacency = FriendLists.pack(
        edges.selectExpr("user_id", "explode(array(user_id, friend_id)) AS friend_id")
    )
    labels = adjacency.blocks.selectExpr("user_id", "user_id AS label").distinct()
    state = LoopState("labels")
    for iteration in range(num_iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            labels, _ = state.save(labels)
        labels = commonest(adjacency.send(labels), "label")
    communities = assign_group_ids(
        labels.withColumnRenamed("user_id", "member"), "community"
    )
    return communities.withColumnRenamed("member", "user_id")
