"""Fit one additive effect per zone to observations on zone pairs, using ridge regression.

For each day, the effects ``z`` minimise the sum of ``(y - z[sender] - z[receiver])^2`` over the
pairs plus the sum of all ``z^2``. They satisfy the sparse normal equations

    (pairs[zone] + 1) * z[zone] + sum of z over its partners = sum of y over its pairs

which are solved by the conjugate gradient method with a Jacobi (diagonal) preconditioner.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.groups import dispatch_by_group_size
from driftwatch.operators.joins import lookup_join
from driftwatch.sources.scratch import stage

# All eigenvalues are at least 1, so this residual tolerance also bounds the error of the effects.
TOLERANCE = 1e-10


def estimate_zone_effects(pairs: DataFrame) -> DataFrame:
    """Estimate the effect of each zone per ``day`` from ``sender``, ``receiver`` and ``y``.

    The result has the columns ``day``, ``zone``, ``pairs`` and ``effect``.
    """
    return dispatch_by_group_size(pairs, ["day"], _solve_in_memory, _solve_with_joins)


def _solve_in_memory(pairs: DataFrame) -> DataFrame:
    def solve_day(pdf: pd.DataFrame) -> pd.DataFrame:
        zone_idx, zones = pd.factorize(pd.concat([pdf["sender"], pdf["receiver"]]))
        partner_idx = np.roll(zone_idx, len(pdf))
        diagonal = np.bincount(zone_idx) + 1
        residual = np.bincount(zone_idx, np.tile(pdf["y"], 2))
        effect = np.zeros(len(zones))
        direction = np.zeros(len(zones))
        rho_prev = 1.0
        while np.linalg.norm(residual) > TOLERANCE:
            preconditioned = residual / diagonal
            rho = residual @ preconditioned
            direction = preconditioned + rho / rho_prev * direction
            matvec = diagonal * direction + np.bincount(
                zone_idx, direction[partner_idx]
            )
            alpha = rho / (direction @ matvec)
            effect = effect + alpha * direction
            residual = residual - alpha * matvec
            rho_prev = rho
        return pd.DataFrame(
            {
                "day": pdf["day"].iloc[0],
                "zone": zones,
                "pairs": diagonal - 1,
                "effect": effect,
            }
        )

    return pairs.groupBy("day").applyInPandas(
        solve_day, "day date, zone string, pairs bigint, effect double"
    )


def _solve_with_joins(pairs: DataFrame) -> DataFrame:
    """Run the conjugate gradient solver with distributed joins, for all days at once.

    Uses the Chronopoulos and Gear (1989) formulation, so each iteration needs one join with the
    pairs and one aggregation by day.
    """
    edges = stage(
        pairs.selectExpr(
            "day",
            "y",
            "stack(2, sender, receiver, receiver, sender) AS (zone, partner)",
        )
    )
    zones = stage(
        edges.groupBy("day", "zone")
        .agg(F.count("*").alias("pairs"), F.sum("y").alias("residual"))
        .withColumns(
            dict.fromkeys(("effect", "direction", "image", "fit", "step"), F.lit(0.0))
        )
    )
    residual_norm = F.sqrt(F.sum(F.expr("residual * residual"))).alias("remaining")
    while (
        not zones.groupBy("day")
        .agg(residual_norm)
        .where(f"remaining > {TOLERANCE}")
        .isEmpty()
    ):
        zones = zones.withColumn("scaled", F.expr("residual / (pairs + 1)"))
        partners = zones.selectExpr("day", "zone AS partner", "scaled")
        partner_sums = (
            lookup_join(edges, partners, ["day", "partner"])
            .groupBy("day", "zone")
            .agg(F.sum("scaled").alias("from_partners"))
        )
        zones = stage(
            zones.join(partner_sums, ["day", "zone"]).withColumn(
                "scaled_image", F.expr("residual + from_partners")
            )
        )
        daily_sums = zones.groupBy("day").agg(
            residual_norm,
            F.expr("sum(residual * scaled) AS new_fit"),
            F.expr("sum(scaled * scaled_image) AS curvature"),
        )
        zones = stage(_conjugate_gradient_step(lookup_join(zones, daily_sums, ["day"])))
    return zones.select("day", "zone", "pairs", "effect")


def _conjugate_gradient_step(zones: DataFrame) -> DataFrame:
    """Run one conjugate gradient iteration.

    The first iteration has no previous search direction. Converged days get a step size of 0.
    """
    step_size_sql = (
        "new_fit / (curvature - coalesce(try_divide(keep * new_fit, step), 0))"
    )
    return (
        zones.withColumn("keep", F.expr("coalesce(try_divide(new_fit, fit), 0)"))
        .withColumns(
            {
                "step": F.expr(f"if(remaining > {TOLERANCE}, {step_size_sql}, 0)"),
                "direction": F.expr("scaled + keep * direction"),
                "image": F.expr("scaled_image + keep * image"),
            }
        )
        .selectExpr(
            "day",
            "zone",
            "pairs",
            "residual - step * image AS residual",
            "effect + step * direction AS effect",
            "direction",
            "image",
            "new_fit AS fit",
            "step",
        )
    )
