"""Namesakes: a season row renamed to another player's name inherits that player's
history under name keys; the mixing report lists it, as the SQL statement does."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq

from gridcast import reports
from gridcast.sql import load_sql

from support import assert_same_rows

TABLES = ("plays", "season_totals", "games", "teams")


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def with_namesake(source):
    """Copy the tables, giving one RB row the name of another RB's latest season.

    The renamed row moves to the year after that season, so under name keys its previous
    season is the other player's, whose play metrics exist. Returns the folder and the
    (Name, Year, player_id, previous_player_id, previous_year) row to expect.
    """
    con = connect(source)
    sql = load_sql("namesake_history_mixing")
    joined = sql[: sql.index("), l AS (")] + ") SELECT * FROM j"
    rows = con.execute(
        f"""WITH x AS ({joined})
        SELECT Name, Year, player_id, source_file, source_row FROM x
        WHERE FantPos = 'RB' AND averageWpa IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY Name ORDER BY Year DESC, source_file DESC, source_row DESC) = 1
        ORDER BY Name, Year LIMIT 1"""
    ).fetchall()
    assert rows, "the tables need one RB season with play metrics"
    name, year, pid, *_ = rows[0]
    other = con.execute(
        f"""SELECT source_file, source_row, player_id FROM season_totals
        WHERE FantPos = 'RB' AND PosRank <= 75 AND player_id <> '{pid}'
        ORDER BY source_file, source_row LIMIT 1"""
    ).fetchone()
    assert other, "the tables need a second RB"
    folder = tempfile.mkdtemp(prefix="namesake-tables-")
    for t in ("plays", "games", "teams"):
        pq.write_table(pq.read_table(f"{source}/{t}.parquet"), f"{folder}/{t}.parquet")
    seasons = con.execute(
        f"""SELECT * REPLACE (
              CASE WHEN source_file = ? AND source_row = ? THEN ? ELSE Name END AS Name,
              CAST(CASE WHEN source_file = ? AND source_row = ? THEN ? ELSE Year END AS INTEGER) AS Year)
            FROM season_totals""",
        [other[0], other[1], name, other[0], other[1], year + 1],
    ).to_arrow_table()
    original = pq.read_schema(f"{source}/season_totals.parquet")
    pq.write_table(seasons.cast(original), f"{folder}/season_totals.parquet")
    return folder, ("RB", name, year + 1, other[2], pid, year)


def test_renamed_row_is_reported(spark, data_root):
    folder, expected = with_namesake(os.path.join(data_root, "sf0.001"))
    got = reports.namesake_history_mixing(spark, folder).toPandas()
    assert expected in {tuple(r) for r in got.itertuples(index=False)}
    assert_same_rows(got, connect(folder).execute(load_sql("namesake_history_mixing")).df())

