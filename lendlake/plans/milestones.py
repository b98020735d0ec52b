"""Lifecycle milestones of each loan from its status history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.plans.dimensions import MOVEMENT_STATUSES

MILESTONE_ORDER = (
    "requested", "approved", "rejected", "cancelled", "funding", "disbursed", "repaid", "written_off",
)
# Priority (not time order) in which a terminal milestone closes a loan.
CLOSING_PRIORITY = ("repaid", "written_off", "rejected", "cancelled")


def loan_milestones(movements: DataFrame, statuses: DataFrame) -> DataFrame:
    """First time each status was reached, the current status and the closing time.

    Movements whose id is outside the vocabulary are ignored; loans left with
    no movement are absent.  The current status is the latest movement, ties
    to the higher lifecycle order.  One aggregation per loan (min of a
    conditional, max_by of a struct), so it combines partially before the shuffle.
    """
    # The vocabulary has eight rows, so broadcasting it is always safe.
    mv = movements.join(F.broadcast(statuses.select("movement_id", "status_name", "lifecycle_order")), "movement_id")
    firsts = [
        F.min(F.when(F.col("status_name") == s, F.col("moved_at"))).alias(f"{s}_at") for s in MILESTONE_ORDER
    ]
    current = F.max_by(
        F.struct("movement_id", "status_name"),
        F.struct(F.col("moved_at"), F.col("lifecycle_order"), F.col("movement_id")),
    )
    agg = mv.groupBy("loan_id").agg(current.alias("_cur"), *firsts)
    return agg.select(
        "loan_id",
        F.col("_cur.movement_id").alias("current_movement_id"),
        F.col("_cur.status_name").alias("current_status_name"),
        *[f"{s}_at" for s in MILESTONE_ORDER],
        F.coalesce(*[F.col(f"{s}_at") for s in CLOSING_PRIORITY]).alias("closed_at"),
    )
