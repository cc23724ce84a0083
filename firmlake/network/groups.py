"""Groups of companies connected through ownership or shared partners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.network.links import get_intercompany_edges, get_shared_partner_edges
from firmlake.operators.graph.communities import louvain_communities
from firmlake.operators.graph.components import (
    symmetrize_edges,
    connected_components,
    with_endpoint_labels,
)
from firmlake.operators.graph.paths import find_nearest_source
from firmlake.operators.relate import count_by, lookup_join
from firmlake.plans.extract import Extract
from firmlake.register import ESTABLISHMENTS, PARTNERS, UNFIT_CODE
from firmlake.sources.scratch import materialize

# Node ID prefixes for the two node types. Companies sort first, so a component's ID is always a company.
COMPANY_NODE, PERSON_NODE = "c", "p"


def find_groups(partners: DataFrame) -> DataFrame:
    """Return ``(cnpj, group_id, group_size)`` for every company that has partners or is a partner."""
    edges = get_intercompany_edges(partners).union(
        get_shared_partner_edges(partners).select("first_company", "cnpj")
    )
    components = connected_components(edges).withColumnRenamed("node", "cnpj")
    return components.join(partners.select("cnpj").distinct(), "cnpj", "full").select(
        "cnpj",
        F.coalesce("component", "cnpj").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def economic_groups(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Group directly or indirectly connected companies, using each group's minimum CNPJ as its ID."""
    return find_groups(Extract(spark, extract_dir).landed(PARTNERS))


def compute_hop_distances(
    partners: DataFrame, source_companies: DataFrame
) -> DataFrame:
    """Return ``(node, hops, source)`` from each reachable company to the nearest of the distinct ``source_companies``."""
    partner_memberships = get_shared_partner_edges(partners).select(
        F.concat(F.lit(PERSON_NODE), "person"), "cnpj"
    )
    ownership_memberships = get_intercompany_edges(partners).select(
        F.concat(F.lit(COMPANY_NODE), "owner", "owned"),
        F.explode(F.array("owner", "owned")),
    )
    return find_nearest_source(
        partner_memberships.union(ownership_memberships), source_companies
    )


def hops_to_unfit_company(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute each company's hop distance to the nearest one declared unfit, via ownership and shared partners."""
    extract = Extract(spark, extract_dir)
    unfit = (
        extract.landed(ESTABLISHMENTS)
        .filter(F.col("st_cadastral") == UNFIT_CODE)
        .select("cnpj")
        .distinct()
    )
    return compute_hop_distances(extract.landed(PARTNERS), unfit).toDF(
        "cnpj", "hops", "nearest_unfit"
    )


def find_communities(partners: DataFrame, resolution: float) -> DataFrame:
    """Return every company from ``find_groups`` with its group and its community within that group.

    People are modelled as nodes alongside companies, so a partner in many companies is one high-degree node
    rather than a dense clique. A community is always connected and its ID is its minimum CNPJ. ``cohesion`` is
    the fraction of its members' edges that are internal to it, or null for an isolated company.
    """
    company = F.lit(COMPANY_NODE)
    person = F.lit(PERSON_NODE)
    ownership_edges = get_intercompany_edges(partners).select(
        F.concat(company, "owner"), F.concat(company, "owned")
    )
    partner_edges = get_shared_partner_edges(partners).select(
        F.concat(person, "person"), F.concat(company, "cnpj")
    )
    edges = materialize(ownership_edges.union(partner_edges).toDF("source", "target"))
    members = _find_connected_communities(edges, resolution)

    connected_companies = _describe_communities(edges, members)
    all_companies = connected_companies.join(
        partners.select("cnpj").distinct(), "cnpj", "full"
    )
    coalesced_ids = {
        name: F.coalesce(name, "cnpj") for name in ("group_id", "community_id")
    }
    return all_companies.withColumns(coalesced_ids).fillna(
        1, ["group_size", "community_size"]
    )


def _find_connected_communities(edges: DataFrame, resolution: float) -> DataFrame:
    """Return ``(node, component)`` for the connected components of each Louvain community.

    The split is needed because moving a node can disconnect its former community. The Louvain iterations
    shuffle 64-bit hashes instead of node IDs; the components are computed on the original IDs.
    """
    hashed = edges.selectExpr(
        "xxhash64(source) AS source",
        "xxhash64(target) AS target",
        "source AS a",
        "target AS b",
    )
    labelled = with_endpoint_labels(
        hashed, louvain_communities(hashed.select("source", "target"), resolution)
    )
    internal_edges_and_self_loops = labelled.selectExpr(
        "stack(2, a, if(source_label = target_label, b, a), b, b)"
    )
    return connected_components(internal_edges_and_self_loops).drop("size")


def _describe_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Compute sizes and cohesion for the connected companies. Groups are derived from the smaller community graph."""
    companies = members.filter(F.col("node").startswith(COMPANY_NODE))
    arcs = with_endpoint_labels(symmetrize_edges(edges), members)
    community_edges = materialize(
        count_by(arcs, ["source_label", "target_label"], "links")
    )
    groups = connected_components(community_edges.drop("links")).selectExpr(
        "node AS component", "component AS whole"
    )
    communities = (
        community_edges.groupBy(F.col("source_label").alias("component"))
        .agg(
            F.expr("sum(if(source_label = target_label, links, 0)) / sum(links)").alias(
                "cohesion"
            )
        )
        .join(count_by(companies, ["component"], "community_size"), "component")
        .join(groups, "component")
    )
    group_sizes = communities.groupBy("whole").agg(
        F.sum("community_size").alias("group_size")
    )
    return lookup_join(
        companies, lookup_join(communities, group_sizes, ["whole"]), ["component"]
    ).selectExpr(
        "substr(node, 2) AS cnpj",
        "substr(whole, 2) AS group_id",
        "group_size",
        "substr(component, 2) AS community_id",
        "community_size",
        "cohesion",
    )


def partner_communities(
    spark: SparkSession, extract_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Split the economic groups, the largest of which span much of the register, into densely connected communities."""
    return find_communities(Extract(spark, extract_dir).landed(PARTNERS), resolution)
