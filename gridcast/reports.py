"""Named jobs over a folder of input tables.

Every function takes a session and the folder holding ``plays``, ``season_totals``,
``games`` and ``teams`` as Parquet, and returns a lazy DataFrame (model summaries are
computed when the function runs; the rows they are computed from stay in Spark).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.current import CURRENT_PLAY_COLUMNS, corrections_log, current_plays
from gridcast.operators.features import feature_output_columns, position_features
from gridcast.operators.copies import expand
from gridcast.operators.play_metrics import all_role_metrics, id_season_metrics, season_metrics
from gridcast.plans import feed, inference, linkage, penalised, projection, seasons as season_checks, team_context, upkeep, validation
from gridcast.plans.projection import ProjectionRun
from gridcast.positions import POSITIONS
from gridcast.sources.tables import read_games, read_plays, read_seasons, read_teams


# -- play metrics -----------------------------------------------------------------------------

def rusher_season_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """EPA and WPA per rusher short name and calendar year, over designed runs."""
    return season_metrics(read_plays(spark, base_dir), "rusher")


def receiver_season_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """EPA and WPA per receiver short name and calendar year, over targeted passes."""
    return season_metrics(read_plays(spark, base_dir), "receiver")


def passer_season_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """EPA and WPA per passer short name and calendar year, over all passes."""
    return season_metrics(read_plays(spark, base_dir), "passer")


def player_id_season_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """EPA and WPA per role, player id and football season."""
    return id_season_metrics(read_plays(spark, base_dir))


def current_role_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name-keyed metrics of all three roles over current play records only."""
    return all_role_metrics(current_plays(read_plays(spark, base_dir)))


# -- feed quality -----------------------------------------------------------------------------

def current_play_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest delivery of every play."""
    return current_plays(read_plays(spark, base_dir), CURRENT_PLAY_COLUMNS)


def play_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return corrections_log(read_plays(spark, base_dir))


def duplicate_delivery_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.duplicate_delivery_impact(read_plays(spark, base_dir))


def calendar_year_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.calendar_year_shift(read_plays(spark, base_dir))


def late_play_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.late_play_arrivals(read_plays(spark, base_dir), read_games(spark, base_dir))


def play_coverage_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.play_coverage_by_year(read_plays(spark, base_dir), read_seasons(spark, base_dir))


def play_record_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.play_record_validation(
        read_plays(spark, base_dir), read_games(spark, base_dir), read_teams(spark, base_dir)
    )


# -- season table -----------------------------------------------------------------------------

def short_name_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_checks.short_name_keys(read_seasons(spark, base_dir))


def short_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_checks.short_name_collisions(read_seasons(spark, base_dir))


def top_ranked_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_checks.top_ranked_seasons(read_seasons(spark, base_dir))


def position_rank_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_checks.position_rank_ties(read_seasons(spark, base_dir))


def season_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_checks.season_duplicate_rows(read_seasons(spark, base_dir))


def season_row_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_checks.season_row_validation(read_seasons(spark, base_dir))


def player_career_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_checks.player_career_summary(read_seasons(spark, base_dir))


def lag_year_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_checks.lag_year_gaps(read_seasons(spark, base_dir))


def unmatched_season_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_checks.unmatched_season_rows(read_seasons(spark, base_dir), read_plays(spark, base_dir))


def short_name_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play-log names of the top-ranked season rows that the short name misses."""
    return season_checks.short_name_recovery(read_seasons(spark, base_dir), read_plays(spark, base_dir))


# -- projection features and split ------------------------------------------------------------

def rb_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProjectionRun.from_tables(spark, base_dir).features("RB")


def wr_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProjectionRun.from_tables(spark, base_dir).features("WR")


def qb_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProjectionRun.from_tables(spark, base_dir).features("QB")


def _features_by_id(spark: SparkSession, base_dir: str, position: str) -> DataFrame:
    spec = POSITIONS[position]
    rows = position_features(read_seasons(spark, base_dir), read_plays(spark, base_dir), spec, by="id")
    return expand(rows).select(*feature_output_columns(spec, by="id"))


def rb_features_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features_by_id(spark, base_dir, "RB")


def wr_features_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features_by_id(spark, base_dir, "WR")


def qb_features_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features_by_id(spark, base_dir, "QB")


def projection_split(spark: SparkSession, base_dir: str) -> DataFrame:
    run = ProjectionRun.from_tables(spark, base_dir)
    return reduce(DataFrame.unionByName, [run.split_assignments(p) for p in POSITIONS])


def feature_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.feature_row_counts(ProjectionRun.from_tables(spark, base_dir))


def training_term_missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.training_term_missingness(ProjectionRun.from_tables(spark, base_dir))


# -- models -----------------------------------------------------------------------------------

def rb_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.model_coefficients(ProjectionRun.from_tables(spark, base_dir), "RB")


def wr_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.model_coefficients(ProjectionRun.from_tables(spark, base_dir), "WR")


def qb_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.model_coefficients(ProjectionRun.from_tables(spark, base_dir), "QB")


def wr_alternative_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the WR trimmed model that also keeps games and games started."""
    return projection.model_coefficients(ProjectionRun.from_tables(spark, base_dir), "WR", ["script"])


def model_fit_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.model_fit_statistics(ProjectionRun.from_tables(spark, base_dir))


def model_residual_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.model_residual_quantiles(ProjectionRun.from_tables(spark, base_dir))


def residual_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.residual_quantiles_approx(ProjectionRun.from_tables(spark, base_dir))


def collinear_term_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.collinear_term_screen(ProjectionRun.from_tables(spark, base_dir))


def significant_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.significant_terms(ProjectionRun.from_tables(spark, base_dir))


def model_term_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which terms of each position's full model remain when insignificant ones are removed."""
    return validation.model_term_selection(ProjectionRun.from_tables(spark, base_dir))


# -- predictions and reports ------------------------------------------------------------------

def rb_holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProjectionRun.from_tables(spark, base_dir).holdout_predictions("RB")


def wr_holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProjectionRun.from_tables(spark, base_dir).holdout_predictions("WR")


def qb_holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProjectionRun.from_tables(spark, base_dir).holdout_predictions("QB")


def holdout_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.holdout_residuals(ProjectionRun.from_tables(spark, base_dir))


def projection_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.projection_model_report(ProjectionRun.from_tables(spark, base_dir))


def feature_gap_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout RMSE per position for rows lagging the year before versus an earlier year."""
    return projection.feature_gap_metrics(ProjectionRun.from_tables(spark, base_dir))


def id_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed-model R squared and holdout RMSE per position, name-keyed and id-keyed."""
    seasons, plays = read_seasons(spark, base_dir), read_plays(spark, base_dir)
    return projection.keyed_model_report(
        ProjectionRun(seasons, plays), ProjectionRun(seasons, plays, key="id")
    )


def namesake_history_mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows whose name-keyed history comes from a different player id."""
    return projection.namesake_history_rows(ProjectionRun.from_tables(spark, base_dir))


def wr_alternative_holdout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy of the WR trimmed model that also keeps games and games started."""
    return projection.alternative_wr_report(ProjectionRun.from_tables(spark, base_dir))


def projection_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.projection_preview(ProjectionRun.from_tables(spark, base_dir))


def next_season_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection.next_season_projection(ProjectionRun.from_tables(spark, base_dir))


def season_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error per season when only earlier seasons are known, next to repeating last season."""
    return validation.season_backtest(ProjectionRun.from_tables(spark, base_dir))


def player_clustered_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients whose errors allow for likeness among the seasons of one player."""
    return inference.player_clustered_coefficients(ProjectionRun.from_tables(spark, base_dir))


def projection_gain_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout error and gain over repeating last season, with 95 percent intervals."""
    return inference.projection_gain_intervals(ProjectionRun.from_tables(spark, base_dir))


def lasso_projection_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each position's full model under a penalty chosen by predicting left-out seasons."""
    return penalised.lasso_projection_model(ProjectionRun.from_tables(spark, base_dir))


def team_context_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out seasons predicted without and with a change of team and the team's strength."""
    run = ProjectionRun.from_tables(spark, base_dir, context=team_context.TEAM_COLUMNS)
    return team_context.team_context_projection(run, read_teams(spark, base_dir))


def team_context_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout error per position without and with the team terms, over the same rows."""
    return team_context.team_context_gain(team_context_projection(spark, base_dir))


#: The season whose play log the original analysis never loaded.
MISSED_SEASON = 2011


def season_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows that change when the missed season's play log arrives late."""
    return upkeep.late_season_changes(read_seasons(spark, base_dir), read_plays(spark, base_dir), MISSED_SEASON)


# -- linking by name --------------------------------------------------------------------------

def season_player_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season rows with the play-log player they most likely belong to."""
    return linkage.season_player_links(read_seasons(spark, base_dir), read_plays(spark, base_dir))


def season_player_link_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of these links against the known player ids."""
    return linkage.link_accuracy(season_player_links(spark, base_dir))
