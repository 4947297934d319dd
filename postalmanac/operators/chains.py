"""Traversal of graphs with at most one outgoing link per node, such as a parent or successor.

Uses pointer jumping: in each pass, every node extends its walk with the walks of the nodes ahead
of it. A chain of any length is resolved in a logarithmic number of passes, each with linear cost.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, count_if, expr

from postalmanac.operators.components import connected_components
from postalmanac.operators.relational import skew_join
from postalmanac.sinks.scratch import ScratchTable, materialize, write_scratch

_JUMPS_PER_PASS = 3
_HAS_BRANCHES_SQL = "min(successor) != max(successor) AS forks"


@dataclass(frozen=True)
class ResolvedChains:
    """The result of :func:`resolve_chains`.

    ``walks`` has one row per ``node`` with an outgoing link: its ``successor``, the node it
    ``reached``, the number of ``hops`` taken, and whether the walk ``has_ended`` at a node with no
    outgoing link. ``longest`` is the maximum hop count of any terminating walk.
    """

    walks: DataFrame
    n_endless: int
    longest: int

    def ends(self) -> DataFrame:
        """Return ``node``, ``reached`` and ``hops`` for the terminating walks."""
        return self.walks.filter("has_ended").select("node", "reached", "hops")

    def cycle_nodes(self) -> DataFrame:
        """Return each ``node`` that lies on a cycle.

        The set of nodes reached by non-terminating walks shrinks as the walks advance. Once another
        hop no longer shrinks it, it contains exactly the nodes on cycles.
        """
        if not self.n_endless:
            return self.walks.select("node").limit(0)
        cyclic_walks = self.walks.filter("NOT has_ended")
        while True:
            reached = cyclic_walks.selectExpr("reached AS node").distinct()
            n_reached, n_after_hop = (
                cyclic_walks.join(reached, "node", "left_semi")
                .agg(F.count("node"), count_distinct("successor"))
                .first()
            )
            if n_reached == n_after_hop:
                return reached
            cyclic_walks = _advance_walks(cyclic_walks).rows


def resolve_chains(links: DataFrame) -> ResolvedChains:
    """Follow ``successor`` from every ``node`` until reaching a node with no row or a null link.

    ``node`` must be unique. Cycles are detected rather than cut off at an iteration limit.
    """
    walks = links.filter("successor IS NOT NULL").selectExpr(
        "node", "successor", "successor AS reached", "1L AS hops", "false AS has_ended"
    )
    max_hops = 1
    previous = None
    while True:
        current = _advance_walks(walks)
        if previous:
            previous.discard()
        max_hops *= _JUMPS_PER_PASS + 1
        # Every walk shorter than max_hops has terminated by now. Any longer terminating walk would
        # pass through a node that is max_hops - 1 hops from its terminal node.
        n_active = current.metrics["n_open"]
        longest = current.metrics["longest"] or 0
        if n_active == 0 or longest < max_hops - 1:
            return ResolvedChains(current.rows, n_active, longest)
        walks, previous = current.rows, current


def find_nodes_reaching(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct ``targets`` and every ``node`` with a path to one. Links may branch.

    Each iteration picks one link per node, preferring links into the set known to reach a target,
    and resolves the resulting chains. Unbranched chains therefore take one iteration at any depth.
    Between iterations, the unresolved graph is contracted and its dead ends are pruned so that
    work is not repeated. The search stops when no link enters the known set.
    """
    known, contractions = targets.select("node"), []
    for attempt in count():
        links = skew_join(links.filter("successor != node"), known, "node", "left_anti")
        selected_links = _pick_links(links, known, attempt)
        if not selected_links.metrics["n_entering"]:
            break
        chains = resolve_chains(selected_links.rows)
        known = _add_reaching_nodes(known, chains.ends())
        if not selected_links.metrics["n_forks"]:
            break
        links = skew_join(links, known, "node", "left_anti")
        if chains.n_endless:
            links, cycle_mapping = _contract_cycles(links, chains)
            contractions.append(cycle_mapping)
        links, path_mapping = _contract_linear_paths(links, known)
        contractions.append(path_mapping)
    for mapping in reversed(contractions):
        known = _add_reaching_nodes(known, mapping)
    return known


def _pick_links(links: DataFrame, known: DataFrame, attempt: int) -> ScratchTable:
    known_successors = known.selectExpr("node AS successor", "true AS is_known")
    priority = f"struct(is_known, xxhash64(node, successor, {attempt}), successor)"
    return write_scratch(
        skew_join(links, known_successors, "successor", "left")
        .groupBy("node")
        .agg(expr(f"max({priority}) AS pick"), expr(_HAS_BRANCHES_SQL))
        .select("node", "pick.successor", "pick.is_known", "forks"),
        "picks",
        n_entering=F.count("is_known"),
        n_forks=count_if("forks"),
    )


def _add_reaching_nodes(known: DataFrame, mapping: DataFrame) -> DataFrame:
    reaching_nodes = skew_join(mapping, known.toDF("reached"), "reached", "left_semi")
    return materialize(known.union(reaching_nodes.select("node")), "reaching")


def _remap_endpoints(links: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in the ``endpoint`` column with its mapped ``reached`` node, if any."""
    joined = skew_join(
        links, mapping.selectExpr(f"node AS {endpoint}", "reached"), endpoint, "left"
    )
    return joined.withColumn(endpoint, coalesce("reached", endpoint)).drop("reached")


def _contract_cycles(
    links: DataFrame, chains: ResolvedChains
) -> tuple[DataFrame, DataFrame]:
    """Contract each cycle in ``chains`` to one node, since all its nodes reach the same targets."""
    cycle_links = chains.walks.join(chains.cycle_nodes(), "node", "left_semi")
    mapping = connected_components(
        cycle_links.selectExpr("node AS a", "successor AS b")
    )
    mapping = mapping.toDF("node", "reached")
    links = _remap_endpoints(
        _remap_endpoints(links, "node", mapping), "successor", mapping
    )
    return materialize(links.filter("successor != node"), "links"), mapping


def _contract_linear_paths(
    links: DataFrame, known: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract unbranched paths, keeping only links from branch nodes to branch or known nodes."""
    nodes = links.groupBy("node").agg(
        F.min("successor").alias("successor"), expr(_HAS_BRANCHES_SQL)
    )
    nodes = materialize(nodes, "forks")
    mapping = resolve_chains(nodes.filter("NOT forks")).ends()
    branch_nodes = nodes.filter("forks").select("node")
    contracted = _remap_endpoints(
        skew_join(links, branch_nodes, "node", "left_semi"), "successor", mapping
    )
    pruned = skew_join(
        contracted,
        branch_nodes.union(known).toDF("successor"),
        "successor",
        "left_semi",
    )
    return materialize(pruned.distinct(), "links"), mapping


def _advance_walks(walks: DataFrame) -> ScratchTable:
    jump_table = walks.selectExpr(
        "node AS reached", "struct(reached, hops, has_ended) AS ahead"
    )
    active_walks = walks.filter("NOT has_ended")
    for _ in range(_JUMPS_PER_PASS):
        active_walks = skew_join(
            active_walks, jump_table, "reached", "left"
        ).selectExpr(
            "node",
            "successor",
            "coalesce(ahead.reached, reached) AS reached",
            "hops + coalesce(ahead.hops, 0) AS hops",
            "coalesce(ahead.has_ended, true) AS has_ended",
        )
    return write_scratch(
        walks.filter("has_ended").unionByName(active_walks),
        "walks",
        n_open=expr("count_if(NOT has_ended)"),
        longest=expr("max(CASE WHEN has_ended THEN hops END)"),
    )
