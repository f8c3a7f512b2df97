"""Risk that spreads between providers over shared patients.

A walk goes from line to line: from a provider to one of its lines, on to a line of the same
patient and that line's provider. Now and then it starts again at a flagged line. The share of
its steps at a provider tells how closely patients tie the provider to flagged lines.

The share per line of a provider solves a linear system whose matrix averages over patients. Its
eigenvalues are known to lie between ``RESTART`` and 1, so Chebyshev iteration applies: every step
passes one message from providers to patients and back over the stored edges, and shrinks the
error to less than half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.session import reliable_checkpoint

RESTART = 0.15
TOLERANCE = 1e-3  # largest relative error of any provider's risk
STEPS = 4  # between two stored states
MOST_STEPS = 200


def _averaged(state: DataFrame, edges: DataFrame) -> DataFrame:
    """provider and ``spread``: the mean, over its lines, of the mean ``move`` of all lines of the line's patient."""
    patients = edges.join(state.select("provider", "move"), "provider").groupBy("patient").agg((F.sum(F.col("move") * F.col("n")) / F.sum("n")).alias("mean"))
    return edges.join(patients, "patient").groupBy("provider").agg((F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("spread"))


def network_risk(lines: DataFrame) -> DataFrame:
    """provider, lines, flagged_lines and network_risk from ``lines`` (provider, patient, flagged).

    Risks add up to 1. They are exactly 0 where no chain of shared patients leads to a flagged line,
    and everywhere if no line is flagged.
    """
    flagged = F.count_if("flagged")
    edges = reliable_checkpoint(lines.groupBy("provider", "patient").agg(F.count(F.lit(1)).alias("n"), flagged.alias("flagged")))
    providers = edges.groupBy("provider").agg(F.sum("n").alias("lines"), F.sum("flagged").alias("flagged_lines"))
    total, marked = edges.agg(F.sum("n"), F.sum("flagged")).first()
    if not marked:
        return providers.withColumn("network_risk", F.lit(0.0))

    centre, radius = (1 + RESTART) / 2, (1 - RESTART) / 2
    start = RESTART * (F.col("flagged_lines") / marked) / (F.col("lines") / total)
    state = providers.select("*", F.lit(0.0).alias("value"), start.alias("rest"), (start / centre).alias("move"))
    state = reliable_checkpoint(state)
    factor, reached = radius / centre, -1
    for step in range(1, MOST_STEPS + 1):
        grown = 1 / (2 * centre / radius - factor)
        rest = F.col("rest") - F.col("move") + (1 - RESTART) * F.col("spread")
        state = state.join(_averaged(state, edges), "provider").select(
            "provider", "lines", "flagged_lines", (F.col("value") + F.col("move")).alias("value"), rest.alias("rest"),
            (grown * factor * F.col("move") + 2 * grown / radius * rest).alias("move"),
        )
        factor = grown
        if step % STEPS:
            continue
        state = reliable_checkpoint(state)
        # The error of a provider's value is at most the norm of what rests, divided by RESTART and the root of its share of lines.
        norm, least, now = state.agg(
            F.sqrt(F.sum(F.col("rest") ** 2 * F.col("lines"))),
            F.min(F.when(F.col("value") != 0, F.abs("value") * F.sqrt("lines"))),
            F.count_if(F.col("value") != 0),
        ).first()
        if now == reached and norm / RESTART <= TOLERANCE * least:
            break
        reached = now
    return state.select("provider", "lines", "flagged_lines", (F.col("value") * F.col("lines") / total).alias("network_risk"))
