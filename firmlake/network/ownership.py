"""Ultimate owners, cycles and influence scores in the corporate ownership graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.network.links import get_intercompany_edges, build_ownership_edges
from firmlake.operators.graph.components import strong_components
from firmlake.operators.graph.paths import roots_above
from firmlake.operators.graph.rank import page_rank
from firmlake.operators.relate import count_by
from firmlake.plans.extract import Extract
from firmlake.register import PARTNERS
from firmlake.sources.scratch import materialize


def ultimate_owners(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the roots of each owned company's ownership chains and the shortest distance to each."""
    edges = get_intercompany_edges(Extract(spark, extract_dir).landed(PARTNERS))
    return roots_above(edges).toDF("cnpj", "ultimate_owner", "depth")


def find_ownership_cycles(partners: DataFrame) -> DataFrame:
    """Return the companies that own each other, directly or indirectly, or that own themselves."""
    edges = build_ownership_edges(partners)
    cycles = strong_components(edges.filter("owner != owned")).withColumnRenamed(
        "node", "cnpj"
    )
    self_owners = edges.filter("owner = owned").selectExpr(
        "owner AS cnpj", "true AS owns_itself"
    )
    return cycles.join(self_owners, "cnpj", "full").select(
        "cnpj",
        F.coalesce("component", "cnpj").alias("ring_id"),
        F.coalesce("size", F.lit(1)).alias("ring_size"),
        F.col("owns_itself").isNotNull().alias("owns_itself"),
    )


def ownership_cycles(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find ownership cycles, in which no member has ultimate control; each is identified by its minimum CNPJ."""
    return find_ownership_cycles(Extract(spark, extract_dir).landed(PARTNERS))


def rank_owners(partners: DataFrame, iterations: int) -> DataFrame:
    """Compute PageRank over owned-to-owner edges, along with each company's direct holding count."""
    reversed_edges = materialize(
        get_intercompany_edges(partners).select("owned", "owner")
    )
    holdings = count_by(reversed_edges, [F.col("owner").alias("cnpj")], "holdings")
    return (
        page_rank(reversed_edges, iterations)
        .toDF("cnpj", "score")
        .join(holdings, "cnpj", "left")
        .fillna(0, "holdings")
    )


def ownership_influence_rank(
    spark: SparkSession, extract_dir: str, iterations: int = 20
) -> DataFrame:
    """Score companies by their direct and indirect holdings using PageRank."""
    return rank_owners(Extract(spark, extract_dir).landed(PARTNERS), iterations)
