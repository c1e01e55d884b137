"""Batch jobs that write their tables, and a command line to run them.

    python -m gridcast.jobs projection --tables DIR --out DIR [--key id]
    python -m gridcast.jobs quality    --tables DIR --out DIR
    python -m gridcast.jobs ingest     --play-logs DIR --workbooks DIR --out DIR
    python -m gridcast.jobs files      --play-logs DIR --workbooks DIR --out DIR
    python -m gridcast.jobs preseason  --play-logs DIR --workbooks DIR --tables DIR --out DIR

``--tables`` is a folder holding ``plays``, ``season_totals``, ``games`` and ``teams`` as
Parquet; ``preseason`` reads only the last two there. Every job overwrites its own output folders under ``--out`` and nothing else.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.copies import expand
from gridcast.operators.current import current_plays
from gridcast.operators.split import TEST_N, TRAIN_N
from gridcast.plans import feed, penalised, projection, seasons
from gridcast.plans.preseason import preseason_projection
from gridcast.plans.projection import ProjectionRun
from gridcast.positions import MODELS, POSITIONS
from gridcast.session import build_session, released_pins
from gridcast.sources.play_logs import PLAY_ID_COLUMNS, PLAY_RECORD_COLUMNS, read_play_logs
from gridcast.sources.tables import read_games, read_plays, read_seasons, read_teams, write_table
from gridcast.sources.workbooks import SEASON_COLUMNS, read_workbooks


@released_pins()
def write_projection(
    spark: SparkSession, tables: str, out: str, key: str = "name"
) -> dict[str, str]:
    """Feature tables, training and holdout tables, model summaries, holdout results and
    the model report, per position.

    ``key`` ``"id"`` links and lags seasons by player id.
    """
    run = ProjectionRun.from_tables(spark, tables, key=key)
    written = {}
    for position in POSITIONS:
        key = position.lower()
        split = run.split(position)
        written[f"{key}_features"] = write_table(run.features(position), f"{out}/{key}/features")
        for name, column in (("train", TRAIN_N), ("holdout", TEST_N)):
            rows = expand(split.where(F.col(column) > 0).drop("_copies"), column)
            written[f"{key}_{name}"] = write_table(rows, f"{out}/{key}/{name}")
        coefficients = projection.model_coefficients(
            run, position, [v for p, v in MODELS if p == position]
        ).withColumn("FantPos", F.lit(position))
        written[f"{key}_coefficients"] = write_table(coefficients, f"{out}/{key}/model_coefficients")
        written[f"{key}_results"] = write_table(run.holdout_predictions(position), f"{out}/{key}/holdout_results")
    written["fit_statistics"] = write_table(projection.model_fit_statistics(run), f"{out}/model_fit_statistics")
    written["lasso_results"] = write_table(penalised.lasso_holdout_predictions(run), f"{out}/lasso_holdout_results")
    written["report"] = write_table(projection.projection_model_report(run), f"{out}/projection_model_report")
    return written


def write_quality(spark: SparkSession, tables: str, out: str) -> dict[str, str]:
    """The clean and quarantined play records, the current play table and flagged season rows."""
    plays, games, teams = read_plays(spark, tables), read_games(spark, tables), read_teams(spark, tables)
    classified = feed.classify_plays(plays, games, teams)
    return {
        "clean_plays": write_table(
            classified.where(F.col("reason").isNull()).select(*plays.columns), f"{out}/clean_plays"
        ),
        "play_quarantine": write_table(
            classified.where(F.col("reason").isNotNull()), f"{out}/play_quarantine"
        ),
        "current_plays": write_table(current_plays(plays, plays.columns), f"{out}/current_plays"),
        "season_quarantine": write_table(
            seasons.season_row_validation(read_seasons(spark, tables)), f"{out}/season_quarantine"
        ),
    }


def write_ingest(spark: SparkSession, play_logs: str | None, workbooks: str | None, out: str) -> dict[str, str]:
    """The play table from per-season CSV files and the season table from workbooks.

    Player ids and the plays' season are kept where the files have them, so that seasons can
    be linked by id.
    """
    written = {}
    if play_logs:
        written["plays"] = write_table(read_play_logs(spark, play_logs, optional=PLAY_ID_COLUMNS), f"{out}/plays.parquet")
    if workbooks:
        written["season_totals"] = write_table(read_workbooks(spark, workbooks, SEASON_COLUMNS | {"player_id": "long"}), f"{out}/season_totals.parquet")
    return written


@released_pins()
def project_files(spark: SparkSession, play_logs: str, workbooks: str, out: str) -> dict[str, str]:
    """Raw files to held-out seasons with predictions, all positions in one table.

    The projection reads the tables that ingestion wrote, never the files.
    """
    written = write_ingest(spark, play_logs, workbooks, out)
    results = projection.all_holdout_predictions(ProjectionRun.from_tables(spark, out))
    written["holdout_results"] = write_table(results, f"{out}/holdout_results.parquet")
    return written


@released_pins()
def project_preseason(spark: SparkSession, play_logs: str, workbooks: str, tables: str, out: str) -> dict[str, str]:
    """Raw files to every player's projected points and place next season.

    Delivered records go to ``play_records``, those that break a rule also to
    ``play_quarantine``; ``current_plays`` holds the latest delivery of each play if it breaks
    none. The projection reads the written tables alone.
    """
    read = spark.read.parquet
    games, teams = read_games(spark, tables), read_teams(spark, tables)
    written = write_ingest(spark, None, workbooks, out)
    records = read_play_logs(spark, play_logs, optional=PLAY_RECORD_COLUMNS)
    written["play_records"] = write_table(records, f"{out}/play_records.parquet")
    records = read(written["play_records"])
    broken = feed.classify_plays(records, games, teams).where(F.col("reason").isNotNull())
    written["play_quarantine"] = write_table(broken, f"{out}/play_quarantine.parquet")
    latest = feed.classify_plays(current_plays(records, records.columns), games, teams)
    # The last season is noted while the plays are written, so they need not be read for it.
    season = Observation()
    kept = latest.where(F.col("reason").isNull()).select(*records.columns).observe(season, F.max("season").alias("last"))
    written["current_plays"] = write_table(kept, f"{out}/current_plays.parquet")
    projected = preseason_projection(read(written["season_totals"]), read(written["current_plays"]), season.get["last"])
    written["preseason_projection"] = write_table(projected, f"{out}/preseason_projection.parquet")
    return written


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gridcast.jobs")
    parser.add_argument("job", choices=("projection", "quality", "ingest", "files", "preseason"))
    parser.add_argument("--tables")
    parser.add_argument("--play-logs")
    parser.add_argument("--workbooks")
    parser.add_argument("--out", required=True)
    parser.add_argument("--key", choices=("name", "id"), default="name",
                        help="link seasons to plays by short name or by player id")
    args = parser.parse_args(argv)
    spark = build_session("gridcast-" + args.job)
    if args.job == "projection":
        written = write_projection(spark, args.tables, args.out, args.key)
    elif args.job == "quality":
        written = write_quality(spark, args.tables, args.out)
    elif args.job == "files":
        written = project_files(spark, args.play_logs, args.workbooks, args.out)
    elif args.job == "preseason":
        written = project_preseason(spark, args.play_logs, args.workbooks, args.tables, args.out)
    else:
        written = write_ingest(spark, args.play_logs, args.workbooks, args.out)
    for name, path in written.items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
