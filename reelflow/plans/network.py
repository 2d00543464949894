"""Co-acting network jobs over the credits stage of the latest credit load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import graph
from reelflow.plans import models
from reelflow.plans.context import Catalog
from reelflow.plans.sql_parts import TOKEN_LIST_SQL
from reelflow.session import cut_lineage


def _actor_memberships(spark: SparkSession, root: str) -> DataFrame:
    credits = models.credits_stage(Catalog(spark, root).raw_credits_latest)
    return graph.memberships(credits, "ACTOR")


def costar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different actors who share at least two titles."""
    return graph.shared_title_counts(cut_lineage(_actor_memberships(spark, root)))


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's connected community (its least name) and the community's size."""
    members = cut_lineage(_actor_memberships(spark, root))
    labels = graph.connected_components(members.select("name"), graph.star_edges(members))
    return graph.component_sizes(labels)


def collaboration_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's damped random-walk rank in the co-acting network (scores sum to 1)."""
    members = cut_lineage(_actor_memberships(spark, root))
    multi = graph.shared_title_counts(members)
    return graph.random_walk_rank(members, multi)


COSTAR_PAIRS_SQL = """
WITH c AS (
  SELECT DISTINCT id, upper(trim(name)) AS name FROM credit_loads
  WHERE _loaded_at = (SELECT max(_loaded_at) FROM credit_loads) AND role = 'ACTOR'
    AND id IS NOT NULL AND name IS NOT NULL AND id NOT IN ({tokens}) AND name NOT IN ({tokens}))
SELECT a.name AS name_a, b.name AS name_b, CAST(count(*) AS BIGINT) AS titles_together
FROM c a JOIN c b ON a.id = b.id AND a.name < b.name
GROUP BY 1, 2 HAVING count(*) >= 2""".format(tokens=TOKEN_LIST_SQL)
