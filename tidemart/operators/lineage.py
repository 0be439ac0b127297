"""Run lineage across parent runs and retries."""

from pyspark.sql import DataFrame

from tidemart.operators.joins import join_lookup, union_all
from tidemart.operators.runs import STATUSES
from tidemart.sources.scratch import materialize_with_metrics


def trace_to_roots(runs: DataFrame) -> DataFrame:
    """Return each run's `root_run_id`, `depth` below the root and number of `failed_ancestors`.

    A root is a run whose parent is null or not in the log. All three are null for a run whose
    chain ends in a cycle.

    Uses pointer jumping: each iteration replaces a run's ancestor pointer with that ancestor's
    own pointer. The distance doubles each time, so a chain of n runs takes about log2(n)
    iterations, each of which materializes only the runs that were still unresolved.
    """
    pointers, counts = _materialize_pointers(_init_parent_pointers(runs))
    resolved = []
    # Depths are contiguous: once an iteration resolves no run, all remaining runs lead into cycles.
    while 0 < counts["arrived"] < counts["rows"]:
        ancestors = union_all([*resolved, pointers])
        resolved.append(pointers.filter("at_root"))
        pointers, counts = _materialize_pointers(
            _jump_pointers(pointers.filter("NOT at_root"), ancestors)
        )
    return union_all([*resolved, pointers]).selectExpr(
        "run_id",
        "if(at_root, ancestor, NULL) AS root_run_id",
        "if(at_root, depth, NULL) AS depth",
        "if(at_root, failed_ancestors, NULL) AS failed_ancestors",
    )


def _init_parent_pointers(runs: DataFrame) -> DataFrame:
    """Point each run at its parent, and each root at itself."""
    parents = runs.selectExpr(
        "run_id AS parent_run_id",
        f"bigint(run_status <=> '{STATUSES['failed']}') AS has_failed",
    )
    children = runs.select("run_id", "parent_run_id")
    return join_lookup(children, parents, "parent_run_id", "left").selectExpr(
        "run_id",
        "if(has_failed IS NULL, run_id, parent_run_id) AS ancestor",
        "bigint(has_failed IS NOT NULL) AS depth",
        "coalesce(has_failed, 0) AS failed_ancestors",
        "has_failed IS NULL AS at_root",
    )


def _jump_pointers(unresolved: DataFrame, ancestors: DataFrame) -> DataFrame:
    next_pointers = ancestors.selectExpr(
        "run_id AS ancestor",
        "struct(ancestor, depth, failed_ancestors, at_root) AS onward",
    )
    return join_lookup(unresolved, next_pointers, "ancestor").selectExpr(
        "run_id",
        "onward.ancestor",
        "depth + onward.depth AS depth",
        "failed_ancestors + onward.failed_ancestors AS failed_ancestors",
        "onward.at_root",
    )


def _materialize_pointers(pointers: DataFrame) -> tuple[DataFrame, dict]:
    return materialize_with_metrics(pointers, arrived="count_if(at_root)")
