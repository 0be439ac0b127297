"""Size estimation for deciding whether a DataFrame can be broadcast."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tidemart.session import get_broadcast_threshold


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's input data fits within the session's broadcast threshold.

    Input size is an upper bound as long as joins don't multiply rows. Spark's own check is not
    useful for such plans, because it estimates a join's size as the product of both sides.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    query_execution = rows._jdf.queryExecution()
    input_bytes = sum(
        map(
            _estimate_plan_bytes,
            _seq_to_list(query_execution.analyzed().collectLeaves()),
        )
    )
    return (
        input_bytes <= threshold
        or _estimate_plan_bytes(query_execution.optimizedPlan()) <= threshold
    )


def _estimate_plan_bytes(plan: JavaObject) -> int:
    """Return Spark's estimate, which reflects column pruning, capped at the total input size."""
    estimate = plan.stats().sizeInBytes()
    children = _seq_to_list(plan.children())
    return (
        min(estimate, sum(map(_estimate_plan_bytes, children)))
        if children
        else estimate
    )


def _seq_to_list(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
