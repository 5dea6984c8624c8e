"""Reports on how school mergers affect the roster and what single-hop merger resolution misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    struct,
)

from seatkeeper.functions.columns import reverse_integer_order
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.chains import find_reachable_terminals
from seatkeeper.operators.combine import sum_by_key, union_all
from seatkeeper.operators.components import connected_components
from seatkeeper.operators.cycles import find_cycle_edges
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import checkpoint_with_metrics
from seatkeeper.plans.roster import SEAT, RosterPlan
from seatkeeper.plans.routes import ROUTE_KEY, get_offered_levels
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.session import run_concurrently
from seatkeeper.sources.tables import Source, read_table


def build_merger_edges(mergers: DataFrame) -> DataFrame:
    """Build distinct edges from absorbed schools (`source`) to absorbing schools (`target`), excluding self-loops."""
    edges = mergers.filter(col("rbd") != col("rbd_principal"))
    return edges.select(
        col("rbd").alias("source"), col("rbd_principal").alias("target")
    ).distinct()


def merger_student_flows(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Count the guaranteed seats that mergers move between schools, and their share at the receiving school."""
    by_school_pair = (
        RosterPlan(spark, source, rules).winners("rbd").groupBy("rbd", "rbd_2019")
    )
    flows = checkpoint_with_metrics(
        by_school_pair.agg(
            count("*").alias("n_students"),
            F.min("cod_nivel_2019").alias("lowest_level"),
            F.max("cod_nivel_2019").alias("highest_level"),
        )
    )
    intake = flows.rows.groupBy("rbd_2019").agg(F.sum("n_students").alias("intake"))
    transfers = flows.rows.filter(col("rbd") != col("rbd_2019"))
    transfers_with_intake = Lookup(intake, ["rbd_2019"], flows.n_bytes).attach(
        transfers, spread_by="rbd"
    )
    return transfers_with_intake.withColumn(
        "share_of_receiver", col("n_students") / col("intake")
    ).drop("intake")


def merger_final_schools(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve merger chains to their terminal schools and flag cycles."""
    edges = build_merger_edges(read_table(spark, source, "mergers"))
    absorbed = Lookup.computed(edges.select("source").distinct(), ["source"])
    flagged_edges = absorbed.renamed(source="target").flag(
        edges, "goes_on", spread_by="source"
    )
    terminals, cycle_nodes = run_concurrently(
        spark,
        lambda: find_reachable_terminals(
            flagged_edges.withColumn("arrived", ~col("goes_on"))
        ),
        lambda: Lookup.computed(
            find_cycle_edges(edges).select("source").distinct(), ["source"]
        ),
    )
    unresolved = absorbed.rows.join(
        terminals.select("source").distinct(), "source", "anti"
    )
    outcomes = cycle_nodes.flag(
        union_all([terminals, unresolved]), "in_cycle", spread_by="target"
    )
    return outcomes.withColumnsRenamed({"source": "rbd", "target": "final_rbd"})


def merger_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group schools into connected components of the merger graph, with school and student counts per group."""
    edges = build_merger_edges(read_table(spark, source, "mergers"))
    members = connected_components(edges).renamed(node="rbd", root="group_rbd")
    enrollments_by_group = members.attach(
        read_table(spark, source, "enrollments"), "inner"
    ).groupBy("group_rbd")
    group_sizes = sum_by_key(
        [
            members.rows.select("group_rbd", lit(1).alias("n_schools")),
            enrollments_by_group.agg(count_distinct("sal_run").alias("n_students")),
        ],
        ["group_rbd"],
    )
    return Lookup.computed(group_sizes, ["group_rbd"]).attach(
        members.rows, spread_by="rbd"
    )


def merger_chain_lost_seats(
    spark: SparkSession, source: Source, rules: Rules = RULES_2019
) -> DataFrame:
    """Find the students who have no seat only because merger resolution stops after one hop."""
    plan, routes = run_concurrently(
        spark,
        lambda: RosterPlan(spark, source, rules),
        lambda: _build_multi_hop_routes(spark, source, rules),
    )
    candidates = routes.attach(
        plan.levelled().filter("eligible").dropna(subset="sal_run"), "inner"
    )
    preference = struct(
        "joined",
        reverse_integer_order("hops"),
        "rbd_2019",
        reverse_integer_order("src_order"),
    )
    best_candidates = Lookup.computed(
        deduplicate_by_preference(
            candidates, ["sal_run"], preference, ["rbd", *SEAT, "hops"]
        ),
        ["sal_run"],
    )
    seated_ids = (
        plan.candidates(best_candidates.attach(plan.enrollments, "semi"))
        .select("sal_run")
        .distinct()
    )
    return best_candidates.rows.join(seated_ids, "sal_run", "anti")


def _filter_chained_edges(edges: DataFrame) -> DataFrame:
    """Keep the edges that are part of a multi-hop path. The roster's single-hop lookup already covers the rest."""
    intermediate_nodes = Lookup.computed(
        edges.select("source").intersect(edges.select("target")), ["source"]
    )
    flagged_edges = intermediate_nodes.flag(edges, "continues", spread_by="target")
    flagged_edges = intermediate_nodes.renamed(source="target").flag(
        flagged_edges, "continued", spread_by="source"
    )
    return flagged_edges.filter("continues or continued").select(*edges.columns)


def _build_multi_hop_routes(
    spark: SparkSession, source: Source, rules: Rules
) -> Lookup:
    """Map each school and next level to the nearest other school along the merger edges that offers that level.

    The edges are replicated for each level in `level_codes`, with schools that offer the level as terminal
    nodes. A cycle can make a school its own nearest terminal, so the two nearest are kept, which is always
    enough to find the nearest other school.
    """
    level_codes = read_table(spark, source, "level_codes")
    next_levels = level_codes.select(
        collect_set(col("cod_nivel") + rules.promotion_step)
    )
    edges = _filter_chained_edges(
        build_merger_edges(read_table(spark, source, "mergers"))
    ).withColumn("levels", next_levels.scalar())
    offer = get_offered_levels(read_table(spark, source, "supplied_offer"))
    offer_lookup = Lookup.computed(offer, ["rbd", "cod_nivel"]).renamed(
        rbd="target", cod_nivel="cod_nivel_2019"
    )
    edges_by_level = offer_lookup.flag(
        edges.withColumn("cod_nivel_2019", explode("levels")),
        "arrived",
        spread_by="source",
    )

    terminals = find_reachable_terminals(
        edges_by_level, within=["cod_nivel_2019"], nearest=2
    )
    routes = terminals.filter(col("source") != col("target")).withColumnsRenamed(
        {"source": "rbd", "target": "rbd_2019"}
    )
    shortest_routes = deduplicate_by_preference(
        routes,
        ROUTE_KEY,
        struct(reverse_integer_order("hops"), "rbd_2019"),
        ["rbd_2019", "hops"],
    )
    return Lookup.computed(shortest_routes, ROUTE_KEY)
