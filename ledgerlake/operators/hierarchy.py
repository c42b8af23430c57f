"""Reporting-hierarchy jobs: chains to the top, cycles and team rollups.

The hierarchy is a table of (employee, manager) links.  Each job
iterates joins of that table with itself on the cluster; the driver only
decides when to stop, from a row count per round.  Every round's result
is checkpointed to the shared checkpoint folder so the lineage stays one
round deep and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round reliably (shared checkpoint folder) and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reporting_chain(employees: DataFrame) -> DataFrame:
    """(EmployeeID, TopManagerID, Depth, InCycle) for every employee.

    Pointer jumping: every unresolved employee holds a pointer to an
    ancestor and the number of links to it; each round replaces the
    pointer by the pointer's pointer, doubling the distance covered, so
    the rounds grow with log(depth).  A chain ends at an employee whose
    manager is NULL or not an employee.  Chains that never end run into a
    loop: their top and depth are NULL and InCycle is true.
    """
    links = employees.select("EmployeeID", "ManagerID").distinct()
    ids = links.select(F.col("EmployeeID").alias("ManagerID")).distinct().withColumn("_known", F.lit(True))
    start = (links.join(ids, "ManagerID", "left")
             .select("EmployeeID",
                     F.when(F.col("_known"), F.col("ManagerID")).otherwise(F.col("EmployeeID")).alias("ptr"),
                     F.when(F.col("_known"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
                     F.col("_known").isNull().alias("done")))
    state = _cut(start)
    resolved = state.where("done").count()
    while True:
        look = state.select(F.col("EmployeeID").alias("ptr"), F.col("ptr").alias("_ptr"),
                            F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        stepped = (state.join(look, "ptr", "left")
                   .select("EmployeeID",
                           F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_ptr")).alias("ptr"),
                           F.when(F.col("done"), F.col("dist"))
                           .otherwise(F.col("dist") + F.col("_dist")).alias("dist"),
                           (F.col("done") | F.col("_done")).alias("done")))
        state = _cut(stepped)
        now_resolved = state.where("done").count()
        if now_resolved == resolved:
            break
        resolved = now_resolved
    return state.select(
        "EmployeeID",
        F.when(F.col("done"), F.col("ptr")).alias("TopManagerID"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("Depth"),
        (~F.col("done")).alias("InCycle"))


def _trim_to_cycles(edges: DataFrame) -> DataFrame:
    """Drop links that cannot lie on a loop, until none can be dropped.

    A link stays only while its employee is someone's manager and its
    manager has a manager of their own; what is left is the loops plus
    any links that run between loops.
    """
    edges = _cut(edges)
    size = edges.count()
    while True:
        has_report = edges.select(F.col("dst").alias("src")).distinct()
        has_manager = edges.select(F.col("src").alias("dst")).distinct()
        kept = edges.join(has_report, "src", "left_semi").join(has_manager, "dst", "left_semi")
        kept = _cut(kept.select("src", "dst"))
        kept_size = kept.count()
        if kept_size == size:
            return kept
        edges, size = kept, kept_size


def manager_cycles(silver_employees: DataFrame) -> DataFrame:
    """Employees from whom following manager links leads back to themselves.

    Works for any link table, even one giving an employee two managers.
    Links that cannot lie on a loop are trimmed first; if every remaining
    employee then has a single manager, the remainder is exactly a set of
    loops.  Otherwise reachability on the (small) remainder decides.
    """
    edges = (silver_employees.where(F.col("ManagerID").isNotNull())
             .select(F.col("EmployeeID").alias("src"), F.col("ManagerID").alias("dst"))
             .distinct())
    core = _trim_to_cycles(edges)
    fan_out = core.groupBy("src").count().agg(F.max("count").alias("m")).first()["m"]
    if fan_out is None:
        return core.select(F.col("src").alias("EmployeeID"))
    if fan_out <= 1:
        return core.select(F.col("src").alias("EmployeeID")).distinct()
    # Semi-naive reachability on the trimmed remainder.
    reach = _cut(core.select(F.col("src").alias("start"), F.col("dst").alias("at")).distinct())
    frontier = reach
    while frontier.count() > 0:
        step = (frontier.join(core.select(F.col("src").alias("at"), "dst"), "at")
                .select("start", F.col("dst").alias("at")).distinct())
        frontier = _cut(step.join(reach, ["start", "at"], "left_anti"))
        reach = _cut(reach.unionByName(frontier))
    return reach.where(F.col("start") == F.col("at")).select(F.col("start").alias("EmployeeID")).distinct()


def ancestor_pairs(links: DataFrame) -> DataFrame:
    """(EmployeeID, AncestorID) for every manager above each employee.

    ``links`` are (EmployeeID, ManagerID) of a loop-free hierarchy whose
    managers are all in the table.  Built by doubling: after round k each
    employee knows its ancestors at distance 1..2^k and the one exactly
    2^k up, so the rounds grow with log(depth) and each pair is produced
    once.
    """
    pairs = _cut(links.where(F.col("ManagerID").isNotNull())
                 .select("EmployeeID", F.col("ManagerID").alias("AncestorID")))
    jump = pairs.select("EmployeeID", F.col("AncestorID").alias("JumpID"))
    while jump.count() > 0:
        further = (jump.join(pairs.select(F.col("EmployeeID").alias("JumpID"), "AncestorID"), "JumpID")
                   .select("EmployeeID", "AncestorID"))
        next_jump = (jump.join(jump.select(F.col("EmployeeID").alias("JumpID"),
                                           F.col("JumpID").alias("_next")), "JumpID")
                     .select("EmployeeID", F.col("_next").alias("JumpID")))
        pairs = _cut(pairs.unionByName(further))
        jump = _cut(next_jump)
    return pairs


def team_sales_rollup(employees: DataFrame, fact: DataFrame) -> DataFrame:
    """(EmployeeID, TeamSize, OwnSales, TeamSales) for every employee off any loop.

    TeamSize counts everyone below the employee in the reporting chain;
    TeamSales adds their sales to the employee's own.  Sales are summed
    per seller first, so the hierarchy joins only see one row per person.
    """
    chain = reporting_chain(employees)
    members = chain.where(~F.col("InCycle")).select("EmployeeID")
    ids = members.withColumn("_known", F.lit(True)).withColumnRenamed("EmployeeID", "ManagerID")
    links = (employees.select("EmployeeID", "ManagerID")
             .join(members, "EmployeeID", "left_semi")
             .join(ids, "ManagerID", "left")
             .select("EmployeeID", F.when(F.col("_known"), F.col("ManagerID")).alias("ManagerID")))
    own = (fact.groupBy(F.col("SalesPersonID").alias("EmployeeID"))
           .agg(F.sum("Sales").alias("OwnSales")))
    own = members.join(own, "EmployeeID", "left").select(
        "EmployeeID", F.coalesce("OwnSales", F.lit(0)).cast("decimal(22,2)").alias("OwnSales"))
    pairs = ancestor_pairs(links)
    below = (pairs.join(own, "EmployeeID")
             .groupBy(F.col("AncestorID").alias("EmployeeID"))
             .agg(F.count(F.lit(1)).alias("TeamSize"), F.sum("OwnSales").alias("_below")))
    return (own.join(below, "EmployeeID", "left")
            .select("EmployeeID",
                    F.coalesce("TeamSize", F.lit(0)).cast("bigint").alias("TeamSize"),
                    "OwnSales",
                    (F.col("OwnSales") + F.coalesce("_below", F.lit(0))).cast("decimal(22,2)")
                    .alias("TeamSales")))
