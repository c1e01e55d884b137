"""Next season's projected points per game and place of every player, linked by player id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.copies import COPIES
from gridcast.operators.features import top_ranked
from gridcast.operators.regression import fit_models
from gridcast.plans.projection import ProjectionRun, as_previous_season, stack_positions
from gridcast.positions import LABEL, PLAY_METRICS, POSITIONS
from gridcast.session import pin


def preseason_projection(seasons: DataFrame, plays: DataFrame, last: int | None = None) -> DataFrame:
    """One row per position and player who ranked among the best in the last season played.

    ``plays`` holds one valid record per play; its latest ``season`` is the last one played, and
    season rows after it are ignored. ``last`` is that season if already known; otherwise the plays
    are read for it. Trimmed models are fitted on all seasons before, none held out. ``prediction``
    is null where the player lacks a term, say for want of plays; ``place`` ranks the predictions
    of a position, ties sharing the better place. Without plays the result is empty. Raises
    ``NoResidualDegreesOfFreedom`` when a position has too few seasons to fit.
    """
    if last is None:
        last = plays.agg(F.max("season")).first()[0]
    if last is None:
        # Nothing was played, so no row can be of the last season.
        return seasons.limit(0).select(
            "FantPos", "player_id", "Name", F.lit(None).cast("int").alias("target_year"),
            F.lit(None).cast("double").alias("prediction"), F.lit(None).cast("int").alias("place"),
        )
    # Features and projections of every position read the ranked seasons, and fitting reads its rows
    # twice. Both tables hold only the best players of each season.
    ranked = pin(top_ranked(seasons.where(F.col("Year") <= last), tuple(POSITIONS)), durable=False)
    run = ProjectionRun(ranked, plays, key="id")
    models = {position: spec.variants["trimmed"] for position, spec in POSITIONS.items()}
    rows = stack_positions({p: run.feature_rows(p) for p in POSITIONS}, {t for terms in models.values() for t in terms}, COPIES)
    rows = pin(rows, durable=False)
    fits = fit_models(rows, LABEL, models, weight_col=COPIES, group_col="FantPos", model_groups={p: p for p in POSITIONS})

    parts = []
    for position, spec in POSITIONS.items():
        carried = sorted({"Name", "Age", *[src for src, _ in spec.season_lags]})
        latest = (
            top_ranked(run.seasons, (position,), run.top_n).where((F.col("Year") == last) & F.col("player_id").isNotNull())
            .groupBy("player_id")
            .agg(F.max_by(F.struct(*carried), F.struct("source_file", "source_row")).alias("_row"))
            .select("player_id", "_row.*")
        )
        metrics = run.id_metrics().where((F.col("role") == spec.role) & (F.col("season") == last))
        terms = latest.join(metrics.select("player_id", *PLAY_METRICS), "player_id", "left").select(
            "player_id", "Name", *as_previous_season(position)
        )
        parts.append(terms.select(F.lit(position).alias("FantPos"), "player_id", "Name", fits[position].fitted().alias("prediction")))
    # One season's best players of a position: a short list, however many plays there are.
    best_first = Window.partitionBy("FantPos").orderBy(F.col("prediction").desc_nulls_last())
    return reduce(DataFrame.unionByName, parts).select(
        "FantPos", "player_id", "Name", F.lit(last + 1).cast("int").alias("target_year"), "prediction",
        F.when(F.col("prediction").isNotNull(), F.rank().over(best_first)).cast("int").alias("place"),
    )
