"""Where visitors go next: moves from brand to brand, and the brands that draw them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rounds of sharing out scores between two checkpoints.
STEPS = 10


def brand_moves(raw_visits: DataFrame) -> DataFrame:
    """How often a user's next stop after one brand is at another: brand, next_brand, moves.

    Stops at one brand at one time count once.  Every brand with a stop also has a row with itself, of 0 moves.
    The stops of each day are put in order apart, so that a busy user is spread over many tasks; then
    each day's last stop is followed by the first one of the user's next day.
    """
    day = F.to_date("arrival_local").alias("_day")
    stops = (
        raw_visits.where(F.col("brand").isNotNull()).select("user_id", day, "arrival_local", "brand").distinct()
        .repartition("user_id", "_day")
    )
    in_order = Window.partitionBy("user_id", "_day").orderBy("arrival_local", "brand")
    within = stops.select("brand", F.lead("brand").over(in_order).alias("next_brand"))
    stop = F.struct("arrival_local", "brand")
    days = stops.groupBy("user_id", "_day").agg(F.min(stop).alias("_first"), F.max(stop).alias("_last"))
    following = F.lead("_first").over(Window.partitionBy("user_id").orderBy("_day"))
    between = days.select(F.col("_last.brand").alias("brand"), following["brand"].alias("next_brand"))
    itself = stops.select("brand", F.col("brand").alias("next_brand"))
    moved = F.col("brand") != F.col("next_brand")
    return (
        within.unionByName(between).where(moved).unionByName(itself)
        .groupBy("brand", "next_brand").agg(F.count_if(moved).alias("moves"))
    )


def brand_flow_rank(raw_visits: DataFrame, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """Moves to and from every brand, and a score that is high where visitors of high-scoring brands go next.

    A brand hands on ``damping`` of its score, in proportion to its moves; the rest, and what brands without
    moves from them hold, is spread evenly.  Scores sum to 1, each within ``tolerance`` (relative) on either side.

    Even spreading only scales the scores, so they are found as ``score = 1 + what is handed on`` and scaled
    at the end.  Every few rounds all scores are scaled so that together they fit that rule, which leaves only
    the differences between brands to settle.
    """
    moves = brand_moves(raw_visits).checkpoint()
    total_out = F.sum("moves").over(Window.partitionBy("brand"))
    share = F.when(F.col("moves") > 0, F.lit(damping) * F.col("moves") / total_out).otherwise(F.lit(0.0))
    shares = moves.select("brand", "next_brand", share.alias("_share")).checkpoint()

    own = F.col("brand") == F.col("next_brand")
    state = shares.where(own).select("brand", F.lit(1.0).alias("score"), F.lit(0.0).alias("_last"))
    while True:
        for _ in range(STEPS):
            handed_on = F.sum(F.col("_share") * F.col("score"))
            state = (
                shares.join(state, "brand").groupBy("next_brand")
                .agg((handed_on + 1).alias("_score"), F.max(F.when(own, F.col("score"))).alias("_last"))
                .select(F.col("next_brand").alias("brand"), F.col("_score").alias("score"), "_last")
            )
        state = state.checkpoint()
        step = F.col("score") - F.col("_last")
        brands, gap, growth = state.agg(F.count(F.lit(1)), F.sum(F.abs(step)), F.sum(step)).first()
        # All later steps together are at most this large, and no score is below 1.
        if not brands or gap * damping / (1 - damping) <= tolerance / 2:
            break
        scale = brands / (brands - growth)
        state = state.withColumn("score", (F.col("score") - 1) * F.lit(scale) + 1)

    out = moves.groupBy("brand").agg(F.sum("moves").alias("moves_out"))
    into = moves.groupBy(F.col("next_brand").alias("brand")).agg(F.sum("moves").alias("moves_in"))
    return into.join(out, "brand").join(state, "brand").select(
        "brand", "moves_in", "moves_out", (F.col("score") / state.agg(F.sum("score")).scalar()).alias("score"),
    )
