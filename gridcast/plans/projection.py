"""The season-to-season projection, end to end, and the reports built on it.

For each modelled position (RB, WR, QB): features from season totals and play metrics,
an exact 75/25 split, least-squares fits of the full and trimmed formulas on the training
rows, and predictions of the trimmed model for held-out seasons.

``ProjectionRun`` holds one run over a pair of input tables. It materialises each
position's split feature table once (in the checkpoint folder when the session names
one) and fits all model variants of a position together in two aggregation passes, so a
report that needs several models does not recompute its inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.columns import is_missing, short_name_key
from gridcast.operators.copies import COPIES, expand
from gridcast.operators.features import (
    feature_output_columns,
    position_features,
    top_ranked,
)
from gridcast.operators.play_metrics import all_role_metrics, id_season_metrics
from gridcast.operators.quantiles import approx_quantile_columns, exact_quantiles
from gridcast.operators.regression import ModelFit, complete_rows, fit_models
from gridcast.operators.sequence import REPEAT
from gridcast.operators.split import TEST_N, TRAIN_N, exact_split, split_rows
from gridcast.positions import (
    LABEL, MODELS, PLAY_METRICS, POSITIONS, SPLIT_SEED, TOP_N, TRAIN_FRACTION,
)
from gridcast.session import pin
from gridcast.sources.tables import read_plays, read_seasons

SPLIT_TIEBREAK = ["source_file", "source_row", REPEAT]


def stack_positions(tables: dict[str, DataFrame], terms, weight: str) -> DataFrame:
    """The positions' rows in one table: ``FantPos``, the label, ``terms`` (null where a position lacks one) and ``weight``."""
    return reduce(DataFrame.unionByName, [
        rows.select(
            F.lit(position).alias("FantPos"),
            *[(F.col(c) if c in rows.columns else F.lit(None)).cast("double").alias(c) for c in sorted({LABEL, *terms})],
            F.col(weight),
        )
        for position, rows in tables.items()
    ])


def as_previous_season(position: str) -> list[Column]:
    """Model terms of the season after a row that holds one season's statistics and metrics."""
    return [
        (F.col("Age") + 1).alias("Age"),
        *[F.col(src).alias(out) for src, out in POSITIONS[position].season_lags],
        *[F.col(m).alias(f"prev_year_{m}") for m in PLAY_METRICS],
    ]


class ProjectionRun:
    """One projection run over a plays table and a season-totals table."""

    def __init__(
        self,
        seasons: DataFrame,
        plays: DataFrame,
        top_n: int = TOP_N,
        seed: int = SPLIT_SEED,
        fraction: float = TRAIN_FRACTION,
        key: str = "name",
        context: tuple[str, ...] = (),
    ):
        """``key`` is ``"name"`` (short names and calendar years link seasons to plays,
        lags follow names) or ``"id"`` (player ids and football seasons). ``context`` names
        further season columns that the feature rows carry, their own and the preceding row's.
        """
        if key not in ("name", "id"):
            raise ValueError("key must be 'name' or 'id'")
        self.key = key
        self.seasons = seasons
        self.plays = plays
        self.top_n = top_n
        self.seed = seed
        self.fraction = fraction
        self.context = context
        self._split: dict[str, DataFrame] = {}
        self._fits: dict[str, dict[str, ModelFit]] = {}
        self._role_metrics: DataFrame | None = None
        self._id_metrics: DataFrame | None = None
        self._features: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, base_dir: str, **kwargs) -> "ProjectionRun":
        return cls(read_seasons(spark, base_dir), read_plays(spark, base_dir), **kwargs)

    @property
    def spark(self) -> SparkSession:
        return self.seasons.sparkSession

    # -- features and split -------------------------------------------------------------

    def role_metrics(self, role: str) -> DataFrame:
        """Name-keyed play metrics of one role: (player, Year, metrics).

        All three roles come from one scan of the plays table, materialised once: the
        aggregate has one row per (role, short name, year), however many plays there are,
        and every position's features read it instead of scanning the plays again.
        """
        if self._role_metrics is None:
            roles = tuple(spec.role for spec in POSITIONS.values())
            self._role_metrics = pin(all_role_metrics(self.plays, roles), durable=False)
        return self._role_metrics.where(F.col("role") == role).drop("role")

    def id_metrics(self) -> DataFrame:
        """Id-keyed play metrics of all roles, (role, player_id, season, metrics), one scan."""
        if self._id_metrics is None:
            roles = tuple(spec.role for spec in POSITIONS.values())
            self._id_metrics = pin(id_season_metrics(self.plays, roles), durable=False)
        return self._id_metrics

    def feature_rows(self, position: str) -> DataFrame:
        """Collapsed feature rows of a position, before the split, with ``FantPos``."""
        if position not in self._features:
            spec = POSITIONS[position]
            if self.key == "id":
                features = position_features(
                    self.seasons, self.plays, spec, by="id", top_n=self.top_n, metrics=self.id_metrics(),
                    context=self.context,
                )
            else:
                features = position_features(
                    self.seasons, self.plays, spec, top_n=self.top_n, metrics=self.role_metrics(spec.role),
                    context=self.context,
                )
            self._features[position] = features.withColumn("FantPos", F.lit(position))
        return self._features[position]

    def split(self, position: str) -> DataFrame:
        """Collapsed feature rows of a position with their training and holdout counts."""
        if position not in self._split:
            features = self.feature_rows(position)
            self._split[position] = pin(exact_split(features, ["FantPos"], SPLIT_TIEBREAK, self.seed, self.fraction))
        return self._split[position]

    def features(self, position: str) -> DataFrame:
        """The published feature table: one row per feature row, copies included."""
        cols = feature_output_columns(POSITIONS[position], by=self.key)
        return expand(self.feature_rows(position)).select(*cols)

    def split_assignments(self, position: str) -> DataFrame:
        return split_rows(self.split(position), ["FantPos", "Name", "Year"])

    # -- models ---------------------------------------------------------------------------

    def fits(self, position: str) -> dict[str, ModelFit]:
        """All model variants of a position, fitted on its training rows."""
        if position not in self._fits:
            spec = POSITIONS[position]
            train = self.split(position).where(F.col(TRAIN_N) > 0)
            self._fits[position] = fit_models(train, LABEL, spec.variants, weight_col=TRAIN_N, defer_errors=True)
        return self._fits[position]

    def stacked_training(self, positions, terms) -> DataFrame:
        """Training rows of several positions with the label, ``terms`` and ``FantPos``."""
        return stack_positions({p: self.split(p).where(F.col(TRAIN_N) > 0) for p in positions}, terms, TRAIN_N)

    def fit_all(self, positions=None) -> None:
        """Fit every model variant of several positions in one pair of passes.

        The positions' training rows are stacked (each position's own columns, nulls in
        the others) and each model reads only its position's rows, so a report over all
        positions runs two aggregations instead of two per position.
        """
        wanted = [p for p in (positions or POSITIONS) if p not in self._fits]
        if len(wanted) < 2:
            for position in wanted:
                self.fits(position)
            return
        models, groups = {}, {}
        for position in wanted:
            for variant, terms in POSITIONS[position].variants.items():
                models[f"{position}|{variant}"] = terms
                groups[f"{position}|{variant}"] = position
        stacked = self.stacked_training(wanted, {t for terms in models.values() for t in terms})
        fitted = fit_models(stacked, LABEL, models, weight_col=TRAIN_N,
                            group_col="FantPos", model_groups=groups, defer_errors=True)
        for position in wanted:
            self._fits[position] = {
                v: fitted[f"{position}|{v}"] for v in POSITIONS[position].variants
            }

    def fit(self, position: str, variant: str) -> ModelFit:
        """One fitted model; raises when its own rows were too few to fit it."""
        model = self.fits(position)[variant]
        if isinstance(model, Exception):
            raise model
        return model

    def holdout_predictions(self, position: str, variant: str = "trimmed") -> DataFrame:
        """Held-out rows with their actual and predicted points per game."""
        model = self.fit(position, variant)
        held_out = self.split(position).where(F.col(TEST_N) > 0)
        scored = held_out.select(
            "Name", "Year", F.col(LABEL).cast("double").alias(LABEL),
            model.fitted().alias("prediction"), TEST_N,
        )
        return expand(scored, TEST_N)

    def training_residuals(self, position: str, variant: str) -> DataFrame:
        """Residuals of a model over the training rows it was fitted on, weighted."""
        model = self.fit(position, variant)
        used = self.split(position).where(
            (F.col(TRAIN_N) > 0) & complete_rows(LABEL, model.terms)
        )
        return used.select(
            F.lit(position).alias("FantPos"),
            F.lit(variant).alias("variant"),
            (F.col(LABEL).cast("double") - model.fitted()).alias("residual"),
            F.col(TRAIN_N).alias("_w"),
        )


# -- report builders ------------------------------------------------------------------------

COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("variant", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def model_coefficients(run: ProjectionRun, position: str, variants=None) -> DataFrame:
    """Estimate, standard error, t and p per term of each variant; dropped terms null."""
    variants = variants or [v for p, v in MODELS if p == position and v != "script"]
    rows = [(v, *r) for v in variants for r in run.fit(position, v).coefficient_rows()]
    return run.spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


FIT_SCHEMA = T.StructType([
    T.StructField("FantPos", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("n_used", T.LongType()),
    T.StructField("n_dropped", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("df", T.IntegerType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("adj_r2", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("f_stat", T.DoubleType()),
    T.StructField("f_p_value", T.DoubleType()),
])


def model_fit_statistics(run: ProjectionRun, models=MODELS) -> DataFrame:
    run.fit_all()
    rows = []
    for position, variant in models:
        m = run.fit(position, variant)
        rows.append((position, variant, m.n_used, m.n_dropped, m.k, m.df, m.r2, m.adj_r2,
                     m.sigma, m.f_stat, m.f_p_value))
    return run.spark.createDataFrame(rows, FIT_SCHEMA)


SCREEN_SCHEMA = T.StructType([
    T.StructField("FantPos", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("unexplained", T.DoubleType()),
    T.StructField("kept", T.BooleanType()),
])


def collinear_term_screen(run: ProjectionRun, models=MODELS) -> DataFrame:
    """Each term's unexplained variance share and whether the screen kept it."""
    run.fit_all()
    rows = [
        (position, variant, t.term, t.position, t.unexplained, t.kept)
        for position, variant in models
        for t in run.fit(position, variant).term_fits
    ]
    return run.spark.createDataFrame(rows, SCREEN_SCHEMA)


SIGNIFICANT_SCHEMA = T.StructType([
    T.StructField("FantPos", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])


def significant_terms(run: ProjectionRun, level: float = 0.05) -> DataFrame:
    """Terms of each full model with a p-value below ``level``."""
    run.fit_all()
    rows = [
        (position, t.term, t.estimate, t.p_value)
        for position in POSITIONS
        for t in run.fit(position, "full").term_fits
        if t.p_value is not None and t.p_value < level
    ]
    return run.spark.createDataFrame(rows, SIGNIFICANT_SCHEMA)


QUANTILE_SCHEMA = T.StructType([
    T.StructField("FantPos", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("q1", T.DoubleType()),
    T.StructField("median", T.DoubleType()),
    T.StructField("q3", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])


def _all_residuals(run: ProjectionRun, models) -> DataFrame:
    parts = [run.training_residuals(p, v) for p, v in models]
    return reduce(DataFrame.unionByName, parts)


def model_residual_quantiles(run: ProjectionRun, models=MODELS) -> DataFrame:
    """Exact minimum, quartiles and maximum of each model's training residuals."""
    run.fit_all()
    residuals = _all_residuals(run, models).withColumn(
        "_model", F.concat_ws("|", "FantPos", "variant")
    )
    found = exact_quantiles(residuals, "residual", "_model", weight="_w")
    rows = [(p, v, *found[f"{p}|{v}"]) for p, v in models if f"{p}|{v}" in found]
    return run.spark.createDataFrame(rows, QUANTILE_SCHEMA)


def residual_quantiles_approx(run: ProjectionRun, models=MODELS, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles within a rank error of ``n / accuracy``; exact extremes."""
    run.fit_all()
    residuals = expand(_all_residuals(run, models), "_w")
    return residuals.groupBy("FantPos", "variant").agg(*approx_quantile_columns("residual", accuracy))


def all_holdout_predictions(run: ProjectionRun) -> DataFrame:
    """Held-out rows of all positions with actual and predicted points per game."""
    run.fit_all()
    return reduce(DataFrame.unionByName, [
        run.holdout_predictions(p).select(F.lit(p).alias("FantPos"), "Name", "Year", LABEL, "prediction")
        for p in POSITIONS
    ])


def holdout_residuals(run: ProjectionRun) -> DataFrame:
    run.fit_all()
    parts = []
    for position in POSITIONS:
        preds = run.holdout_predictions(position)
        usable = ~is_missing(LABEL) & ~is_missing("prediction")
        residual = F.when(usable, F.col(LABEL) - F.col("prediction"))
        parts.append(preds.select(
            F.lit(position).alias("FantPos"), "Name", "Year", LABEL, "prediction",
            residual.alias("residual"), F.abs(residual).alias("abs_error"),
        ))
    return reduce(DataFrame.unionByName, parts)


def holdout_accuracy(preds: DataFrame, position: str, r2: float | None) -> DataFrame:
    """Scored rows, rows scored without a label, and RMSE (null if a label is missing)."""
    scored = preds.where(F.col("prediction").isNotNull())
    return scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count(F.when(is_missing(LABEL), 1)).alias("missing_labels"),
        F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("_rmse"),
    ).select(
        F.lit(position).alias("FantPos"),
        F.lit(r2).cast("double").alias("r2"),
        F.when((F.col("missing_labels") == 0) & (F.col("scored_rows") > 0), F.col("_rmse"))
        .cast("double").alias("rmse"),
        F.col("scored_rows").cast("long").alias("scored_rows"),
        F.col("missing_labels").cast("long").alias("missing_labels"),
    )


def projection_model_report(run: ProjectionRun) -> DataFrame:
    """Training R squared of each trimmed model and its holdout RMSE."""
    run.fit_all()
    parts = [
        holdout_accuracy(run.holdout_predictions(p), p, run.fit(p, "trimmed").r2)
        for p in POSITIONS
    ]
    return reduce(DataFrame.unionByName, parts)


def feature_gap_metrics(run: ProjectionRun) -> DataFrame:
    """Holdout accuracy of each trimmed model, split by the age of the lagged season.

    ``lag`` is ``previous_year`` when the lagged season is the year before, else
    ``earlier_year``: the cut to top-ranked seasons comes before the lag, so a skipped
    year hands older statistics to the model. Holdout weights are summed, not expanded.
    """
    run.fit_all()
    parts = []
    for position in POSITIONS:
        model = run.fit(position, "trimmed")
        held = run.split(position).where(F.col(TEST_N) > 0).select(
            F.when(F.col("_prev_Year") == F.col("Year") - 1, F.lit("previous_year"))
            .otherwise(F.lit("earlier_year")).alias("lag"),
            F.col(LABEL).cast("double").alias(LABEL),
            model.fitted().alias("prediction"),
            F.col(TEST_N).alias("_w"),
        )
        scored = F.col("prediction").isNotNull()
        parts.append(held.groupBy("lag").agg(
            F.sum("_w").alias("holdout_rows"),
            F.sum(F.when(scored, F.col("_w")).otherwise(0)).alias("scored_rows"),
            F.sum(F.when(scored & is_missing(LABEL), F.col("_w")).otherwise(0)).alias("_missing"),
            F.sum(F.when(scored, F.col("_w") * F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("_sse"),
        ).select(
            F.lit(position).alias("FantPos"), "lag",
            F.col("holdout_rows").cast("long").alias("holdout_rows"),
            F.col("scored_rows").cast("long").alias("scored_rows"),
            F.when((F.col("_missing") == 0) & (F.col("scored_rows") > 0),
                   F.sqrt(F.col("_sse") / F.col("scored_rows"))).cast("double").alias("rmse"),
        ))
    return reduce(DataFrame.unionByName, parts)


def keyed_model_report(name_run: ProjectionRun, id_run: ProjectionRun) -> DataFrame:
    """The model report of a name-keyed and an id-keyed run, one row per position and key."""
    return projection_model_report(name_run).withColumn("key", F.lit("name")).unionByName(
        projection_model_report(id_run).withColumn("key", F.lit("id"))
    ).select("FantPos", "key", "r2", "rmse", "scored_rows", "missing_labels")


def namesake_history_rows(run: ProjectionRun) -> DataFrame:
    """Name-keyed feature rows whose lagged season belongs to another player id.

    The short-name lag follows the trimmed full name, so namesakes (two players with one
    name) hand each other their history; these are the rows id-keyed features fix.
    """
    parts = []
    for position in POSITIONS:
        rows = run.feature_rows(position)
        mixed = rows.where(
            F.col("_prev_player_id").isNotNull() & (F.col("_prev_player_id") != F.col("player_id"))
        )
        parts.append(expand(mixed.select(
            "FantPos", "Name", "Year", "player_id",
            F.col("_prev_player_id").alias("previous_player_id"),
            F.col("_prev_Year").cast("int").alias("previous_year"),
            COPIES,
        )))
    return reduce(DataFrame.unionByName, parts)


def alternative_wr_report(run: ProjectionRun) -> DataFrame:
    return holdout_accuracy(run.holdout_predictions("WR", "script"), "WR", run.fit("WR", "script").r2)


def projection_preview(run: ProjectionRun, rows: int = 6) -> DataFrame:
    """First ``rows`` holdout results per position by Name, Year, PPRPG, prediction.

    Spark applies the row limit inside each map task before the shuffle, so only a few
    rows per task and position travel, whatever the size of the holdout.
    """
    run.fit_all()
    parts = [
        run.holdout_predictions(p).withColumn("FantPos", F.lit(p)) for p in POSITIONS
    ]
    results = reduce(DataFrame.unionByName, parts)
    order = Window.partitionBy("FantPos").orderBy(
        F.col("Name").asc_nulls_last(), F.col("Year").asc_nulls_last(),
        F.col(LABEL).asc_nulls_last(), F.col("prediction").asc_nulls_last(),
    )
    return (
        results.withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") <= rows)
        .select("FantPos", F.col("rn").cast("int"), "Name", "Year", LABEL, "prediction")
    )


def feature_row_counts(run: ProjectionRun) -> DataFrame:
    """Feature, training, holdout, year-gap and incomplete-training row counts."""
    parts = []
    for position, spec in POSITIONS.items():
        df = run.split(position)
        complete = ~is_missing(F.col(LABEL).cast("double"))
        for term in spec.full_terms:
            complete = complete & ~is_missing(F.col(term).cast("double"))
        gap = ~F.col("_prev_Year").eqNullSafe(F.col("Year") - 1)
        parts.append(df.agg(
            F.sum(COPIES).alias("feature_rows"),
            F.sum(TRAIN_N).alias("train_rows"),
            F.sum(TEST_N).alias("test_rows"),
            F.sum(F.when(gap, F.col(COPIES)).otherwise(0)).alias("gap_rows"),
            F.sum(F.when(~complete, F.col(TRAIN_N)).otherwise(0)).alias("incomplete_train_rows"),
        ).select(
            F.lit(position).alias("FantPos"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
                "feature_rows", "train_rows", "test_rows", "gap_rows", "incomplete_train_rows")],
        ))
    return reduce(DataFrame.unionByName, parts)


def training_term_missingness(run: ProjectionRun) -> DataFrame:
    """Training rows missing the label or a full-model term, per position and term."""
    parts = []
    for position, spec in POSITIONS.items():
        terms = [LABEL, *spec.full_terms]
        train = run.split(position).where(F.col(TRAIN_N) > 0)
        counts = train.agg(
            F.sum(TRAIN_N).alias("_rows"),
            *[F.sum(F.when(is_missing(F.col(t).cast("double")), F.col(TRAIN_N)).otherwise(0)).alias(f"_m{i}")
              for i, t in enumerate(terms)],
        )
        pairs = F.array(*[
            F.struct(F.lit(t).alias("term"), F.col(f"_m{i}").alias("missing"))
            for i, t in enumerate(terms)
        ])
        parts.append(counts.select(
            F.lit(position).alias("FantPos"), F.inline(pairs), F.col("_rows").alias("rows")
        ).select(
            "FantPos", "term",
            F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        ))
    return reduce(DataFrame.unionByName, parts)


def next_season_projection(run: ProjectionRun) -> DataFrame:
    """Next-season points per game from each player's latest qualifying season.

    The latest row per name is chosen by an aggregation (``max_by`` on year and workbook
    position), which combines on the map side. Its statistics become the lagged terms of
    the trimmed model, its play metrics are those of its own year, and Age advances by
    one.
    """
    run.fit_all()
    parts = []
    for position, spec in POSITIONS.items():
        model = run.fit(position, "trimmed")
        rows = top_ranked(run.seasons, (position,), run.top_n)
        carried = sorted({"Age", *[src for src, _ in spec.season_lags]})
        latest = (
            rows.groupBy("Name")
            .agg(F.max_by(F.struct("Year", *carried), F.struct("Year", "source_file", "source_row")).alias("_r"))
            .select("Name", "_r.*")
            .withColumn("joinname", short_name_key("Name"))
        )
        metrics = run.role_metrics(spec.role).select(
            F.col("player").alias("joinname"), "Year", *PLAY_METRICS
        )
        terms = latest.join(metrics, ["joinname", "Year"], "left").select(
            "Name",
            (F.col("Year") + 1).cast("int").alias("target_year"),
            *as_previous_season(position),
        )
        parts.append(terms.select(
            F.lit(position).alias("FantPos"), "Name", "target_year",
            model.fitted().alias("prediction"),
        ))
    return reduce(DataFrame.unionByName, parts)
