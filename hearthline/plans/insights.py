"""Approximate summaries and client identity resolution.

* :func:`approx_buyer_reach` - HyperLogLog++ distinct buyers per office
  (``approx_count_distinct``, relative standard deviation 1%), one partial
  sketch per partition merged in the shuffle;
* :func:`approx_ppsf_median` - a per-group quantile sketch
  (``percentile_approx``) with rank error far below 1% of the group;
* :func:`client_identity_clusters` - connected components of the graph of
  emails and phone numbers, by contracting it to stars (each round is two
  joins and a few aggregates; rounds stop when no edge changes), with the
  lineage cut by checkpoints in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.cleanse import digits_only, strip_all
from hearthline.operators.ordinal import materialize

CLOSED = "Closed"


def closed_by_office(deals: DataFrame, agents: DataFrame, offices: DataFrame) -> DataFrame:
    return (deals.filter(F.col("status") == CLOSED)
            .select("buyer_client_id", F.col("closing_agent_id").alias("agent_id"))
            .join(agents.select("agent_id", "office_id"), "agent_id")
            .join(offices.select("office_id", "office_name"), "office_id"))


def approx_buyer_reach(deals: DataFrame, agents: DataFrame, offices: DataFrame,
                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers of each office's closed deals (within a few percent)."""
    return (closed_by_office(deals, agents, offices)
            .groupBy("office_name")
            .agg(F.approx_count_distinct("buyer_client_id", rsd).cast("double")
                 .alias("approx_distinct_buyers"))
            .orderBy("office_name"))


def approx_ppsf_median(deals: DataFrame, listings: DataFrame, homes: DataFrame,
                       cities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per square foot and exact deal count per neighborhood and city."""
    values = (deals.filter(F.col("status") == CLOSED).select("listing_id", "agreed_price")
              .join(listings.select("listing_id", "property_id"), "listing_id")
              .join(homes.filter(F.col("sqft") > 0).select("property_id", "neighborhood_name",
                                                           "city_id", "sqft"), "property_id")
              .join(cities.select("city_id", "city_name"), "city_id")
              .withColumn("ppsf", (F.col("agreed_price") / F.col("sqft")).cast("double")))
    return (values.groupBy("neighborhood_name", "city_name")
            .agg(F.count(F.lit(1)).alias("deal_count"),
                 F.percentile_approx("ppsf", 0.5, accuracy).alias("median_ppsf"))
            .orderBy("neighborhood_name", "city_name"))


# --- client identity -----------------------------------------------------------------

MIN_PHONE_DIGITS = 7


def identity_edges(clients: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges email-node -> phone-node, and each client account's email node.

    Email nodes are trimmed, lower-cased emails; phone nodes are digit strings
    of at least seven digits. Nodes are namespaced ('e:', 'p:') so an email
    and a phone never collide.
    """
    def email_node(c: str):
        e = F.lower(strip_all(c))
        return F.when(F.coalesce(e, F.lit("")) != "", F.concat(F.lit("e:"), e))

    def phone_node(c: str):
        d = digits_only(c)
        return F.when(F.length(d) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), d))

    account_edges = clients.select(email_node("email").alias("a"), phone_node("phone").alias("b"))
    feed_edges = feed.select(email_node("client_email").alias("a"), phone_node("client_phone").alias("b"))
    edges = account_edges.unionByName(feed_edges).dropna().distinct()
    accounts = clients.select("client_id", email_node("email").alias("node")).dropna()
    return edges, accounts


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """(a, least): the smallest of each node ``a`` and the nodes ``b`` that its edges lead to."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, label): the smallest node of each connected component.

    Every round contracts the graph by two star steps: first each node links its
    larger neighbours to the smallest one around it, then each node links its
    smaller neighbours, and itself, to the smallest of them. The number of edges
    never grows, and in the end every node has one edge, to its label. Rounds
    grow with the logarithm of the longest path, whatever the order of its
    nodes. They run until no edge changes (``max_rounds`` only bounds them when
    given). Each is materialised in the shared checkpoint folder, so lineage
    stays short and a lost executor only repeats its tasks of one round.
    """
    nodes = materialize(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    stars = materialize(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    rounds, count = 0, stars.count()
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_least_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        larger = materialize(larger)
        least = _least_neighbour(larger)
        smaller = larger.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        linked = materialize(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        size = linked.count()
        if size == count and linked.join(stars, ["a", "b"], "left_anti").isEmpty():
            return nodes.join(linked.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("label"))
        stars, count = linked, size
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def client_identity_clusters(clients: DataFrame, feed: DataFrame) -> DataFrame:
    """Client accounts that share a person: components with at least two accounts."""
    edges, accounts = identity_edges(clients, feed)
    nodes = accounts.select(F.col("node").alias("a"), F.col("node").alias("b"))
    comps = connected_components(edges.unionByName(nodes))
    labelled = accounts.join(comps, "node")
    per_label = labelled.groupBy("label").agg(F.min("client_id").alias("cluster_id"),
                                              F.count(F.lit(1)).alias("cluster_size"))
    return (labelled.join(per_label, "label")
            .filter(F.col("cluster_size") >= 2)
            .select("client_id", "cluster_id", F.col("cluster_size").cast("long"))
            .orderBy("client_id"))
