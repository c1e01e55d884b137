"""Next season's projection by player id against DuckDB features and NumPy fits."""

import os

import duckdb
import pandas as pd
from support import assert_same_rows
from test_ingest import write

from gridcast.jobs import project_preseason
from gridcast.plans.feed import classify_plays
from gridcast.plans.preseason import preseason_projection
from gridcast.sql import load_sql

VALID_PLAYS = f"""
CREATE TABLE plays AS
WITH current AS (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1),
broken AS ({load_sql("play_record_validation").rstrip().replace("FROM plays p", "FROM records p")})
SELECT * FROM current ANTI JOIN broken USING (play_uid, ingested_at)
"""
LATEST = """
SELECT s.*, trim(s.Name) AS player, m.* FROM season_totals s
LEFT JOIN metrics m ON m.player_id = s.player_id AND m.season = s.Year AND m.role = '{role}'
WHERE FantPos = '{position}' AND PosRank <= 75 AND Year = (SELECT max(season) FROM plays)
QUALIFY row_number() OVER (PARTITION BY s.player_id ORDER BY source_file DESC, source_row DESC) = 1
"""


def test_seasons_and_plays_are_read_once(spark, data_root):
    def counted(table):
        rows, seen = spark.read.parquet(os.path.join(data_root, "sf0.01", f"{table}.parquet")), spark.sparkContext.accumulator(0)

        def passed_on(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return rows, rows.mapInArrow(passed_on, rows.schema), seen

    (seasons, read_seasons, seasons_read), (plays, read_plays, plays_read) = counted("season_totals"), counted("plays")
    last = plays.agg({"season": "max"}).first()[0]
    got = preseason_projection(read_seasons, read_plays, last).toPandas()
    assert (seasons_read.value, plays_read.value) == (seasons.count(), plays.count())
    assert_same_rows(got, preseason_projection(seasons, plays).toPandas())
