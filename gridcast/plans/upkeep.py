"""Stored feature tables that are brought up to date when a play log arrives late.

Play metrics are stored per football season of the log they come from, feature rows in
buckets of players. A log replaces its own season's metrics; only players whose metrics
really changed are computed again, and only their buckets are rewritten. So applying a log
twice changes nothing, and the cost depends on the log and not on all plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import calendar_year, short_name_key, strip_whitespace
from gridcast.operators.copies import COPIES, expand
from gridcast.operators.features import feature_output_columns, position_features
from gridcast.operators.play_metrics import role_rows
from gridcast.positions import POSITIONS
from gridcast.session import released_pins, work_dir

BUCKETS = 32
_KEY = ["role", "player", "Year"]
_SUMS = ["snaps", "totalEpa", "totalWpa"]
#: Features that differ in their last digits with the order of adding up plays.
_INEXACT = ["prev_year_averageEpa", "prev_year_totalEpa", "prev_year_averageWpa", "prev_year_totalWpa"]


def log_metrics(plays: DataFrame) -> DataFrame:
    """Play metrics that can be added up, per ``log`` (football season), role, short name and year."""
    return (
        role_rows(plays, "name", also=("season",))
        .groupBy(F.col("season").alias("log"), "role", "player", calendar_year("game_date").alias("Year"))
        .agg(F.count(F.lit(1)).alias("snaps"), F.sum("epa").alias("totalEpa"), F.sum("wpa").alias("totalWpa"))
    )


class FeatureStore:
    """Feature tables of all positions below ``folder``, with the metrics they rest on."""

    def __init__(self, spark: SparkSession, folder: str, seasons: DataFrame, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder, buckets
        self.seasons = seasons.withColumn("bucket", F.pmod(F.xxhash64(strip_whitespace("Name")), F.lit(buckets)).cast("int"))

    def _write(self, rows: DataFrame, table: str, partition: str) -> None:
        """Replace the partitions that ``rows`` has rows for."""
        (rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(f"{self.folder}/{table}"))

    def _metrics(self) -> DataFrame:
        sums = self.spark.read.parquet(f"{self.folder}/metrics").where("role IS NOT NULL").groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in _SUMS])
        return sums.withColumn("averageEpa", F.col("totalEpa") / F.col("snaps")).withColumn("averageWpa", F.col("totalWpa") / F.col("snaps"))

    def _compute(self, position: str, buckets: list[int]) -> DataFrame:
        """The collapsed feature rows of the given buckets, from the stored metrics."""
        spec = POSITIONS[position]
        metrics = self._metrics().where(F.col("role") == spec.role).drop("role")
        rows = self.seasons.where(F.col("bucket").isin(buckets))
        found = position_features(rows, None, spec, metrics=metrics).groupBy(*feature_output_columns(spec)).agg(F.sum(COPIES).alias(COPIES))
        found = found.withColumn("bucket", F.pmod(F.xxhash64("Name"), F.lit(self.buckets)).cast("int"))
        # A row without a name stands for a bucket that may have lost all others.
        marks = self.spark.createDataFrame([(b,) for b in buckets], "bucket int")
        return found.unionByName(marks, allowMissingColumns=True)

    def features(self, position: str) -> DataFrame:
        """The stored feature table, copies included."""
        return expand(self._stored(position)).select(*feature_output_columns(POSITIONS[position]))

    def _stored(self, position: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{position}").where(F.col("Name").isNotNull())

    @released_pins()
    def build(self, plays: DataFrame) -> None:
        """Write all tables from scratch."""
        self._write(log_metrics(plays), "metrics", "log")
        for position in POSITIONS:
            self._write(self._compute(position, list(range(self.buckets))), position, "bucket")

    @released_pins()
    def apply_log(self, plays: DataFrame) -> DataFrame:
        """Bring the tables up to date with one or more seasons' logs, given whole.

        Returns the feature rows that this changed; see ``changed_rows``.
        """
        work = work_dir(self.spark, "late-log")
        log_metrics(plays).write.parquet(f"{work}/metrics")
        arrived = self.spark.read.parquet(f"{work}/metrics")
        logs = [r["log"] for r in arrived.select("log").distinct().collect()]
        stored = self.spark.read.parquet(f"{self.folder}/metrics").where(F.col("log").isin(logs))
        # Metrics found on one side only belong to players who must be computed again.
        both = arrived.withColumn("side", F.lit(1)).unionByName(stored.withColumn("side", F.lit(-1)))
        rounded = [F.round(c, 9).alias(c) for c in _SUMS]
        (both.groupBy("log", *_KEY, *rounded).agg(F.sum("side").alias("side")).where("side <> 0")
         .select(*_KEY).distinct().write.parquet(f"{work}/touched"))
        touched = self.spark.read.parquet(f"{work}/touched")
        self._write(arrived, "metrics", "log")

        changes = []
        for position, spec in POSITIONS.items():
            names = touched.where(F.col("role") == spec.role).select(F.col("player").alias("joinname"), "Year")
            players = self.seasons.where(F.col("FantPos") == position).select("bucket", "Year", short_name_key(strip_whitespace("Name")).alias("joinname"))
            buckets = [r["bucket"] for r in players.join(names, ["joinname", "Year"], "left_semi").select("bucket").distinct().collect()]
            if not buckets:
                continue
            self._compute(position, buckets).write.parquet(f"{work}/new/{position}")
            new = self.spark.read.parquet(f"{work}/new/{position}")
            old = self._stored(position).where(F.col("bucket").isin(buckets))
            changed_rows(old, new.where(F.col("Name").isNotNull()), position).write.mode("append").parquet(f"{work}/changes")
            self._write(new, position, "bucket")
            changes.append(position)
        schema = "FantPos string, Name string, Year int, change string, prev_year_snaps long, prev_year_averageWpa double"
        return self.spark.read.schema(schema).parquet(f"{work}/changes") if changes else self.spark.createDataFrame([], schema)


def changed_rows(old: DataFrame, new: DataFrame, position: str) -> DataFrame:
    """Feature rows that only one version has: ``change`` is ``gone`` or ``new``.

    Rows are the same when all features agree but the means and sums of play values, whose
    last digits vary. Repeated rows are paired one to one.
    """
    exact = [c for c in feature_output_columns(POSITIONS[position]) if c not in _INEXACT]
    both = old.withColumn("side", -F.col(COPIES)).unionByName(new.withColumn("side", F.col(COPIES)))
    differing = both.groupBy(*exact).agg(F.sum("side").alias("side"), F.max_by("prev_year_averageWpa", "side").alias("added"),
                                         F.min_by("prev_year_averageWpa", "side").alias("removed")).where("side <> 0")
    is_new = F.col("side") > 0
    return expand(differing.select(
        F.lit(position).alias("FantPos"), "Name", F.col("Year").cast("int").alias("Year"),
        F.when(is_new, "new").otherwise("gone").alias("change"), F.col("prev_year_snaps").cast("long").alias("prev_year_snaps"),
        F.when(is_new, F.col("added")).otherwise(F.col("removed")).alias("prev_year_averageWpa"), F.abs("side").alias(COPIES),
    ))


def late_season_changes(seasons: DataFrame, plays: DataFrame, season: int) -> DataFrame:
    """What changes in the feature tables when the play log of ``season`` arrives after all others."""
    store = FeatureStore(seasons.sparkSession, work_dir(seasons.sparkSession, "features"), seasons)
    store.build(plays.where(F.col("season") != season))
    return store.apply_log(plays.where(F.col("season") == season))
