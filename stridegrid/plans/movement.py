"""Movement pipeline jobs: parsing, scoring, dead letters and the reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridegrid.config import DEFAULT_CONFIG, GameConfig
from stridegrid.operators import environment as env_ops
from stridegrid.operators import parse as parse_ops
from stridegrid.operators import reports
from stridegrid.operators import scoring
from stridegrid.session import scratch_path, stored
from stridegrid.sources.tables import read_table, spread
from stridegrid.sources.versions import Versions

REPORT_AS_OF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


class MovementPipeline:
    """The scoring plan over one folder of tables, built lazily and shared by the reports."""

    def __init__(self, spark: SparkSession, base: str, cfg: GameConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.base = base
        self.cfg = cfg
        self._readings = None

    def raw_moves(self) -> DataFrame:
        return spread(read_table(self.spark, self.base, "move_messages"))

    def raw_env(self) -> DataFrame:
        return spread(read_table(self.spark, self.base, "env_messages"))

    def parsed_moves(self, distinct: bool = True) -> DataFrame:
        return parse_ops.parse_movements(self.raw_moves(), distinct=distinct)

    def parsed_env(self) -> DataFrame:
        return parse_ops.parse_environment(self.raw_env())

    def readings(self) -> DataFrame:
        if self._readings is None:
            self._readings = parse_ops.readings(self.parsed_env())
        return self._readings

    def usable_moves(self) -> DataFrame:
        """Usable movement rows; copies of a seq are left for the player shuffle to drop."""
        return parse_ops.movements(self.parsed_moves(distinct=False))

    def folded(self, with_payload: bool = False) -> DataFrame:
        enriched = scoring.attach_multiplier_visible(self.usable_moves(), self.readings())
        extra = ("payload",) if with_payload else ()
        return scoring.fold_by_player(enriched, self.cfg, extra)

    def history(self) -> DataFrame:
        return scoring.to_history(self.folded().where("accepted"))

    def dead_letters(self, folded: DataFrame | None = None) -> DataFrame:
        """All rejected messages; ``folded`` spares the speed gate if movements are scored already, with their payload."""
        pm = self.parsed_moves(distinct=False).where(F.col("reason").isNotNull())
        pe = parse_ops.parse_environment(self.raw_env(), distinct=False).where(F.col("reason").isNotNull())
        parse_rejects = parse_ops.parse_rejects(pm, pe).dropDuplicates(["seq", "source"])
        if folded is None:
            moves = self.usable_moves().withColumn("env_multiplier", F.lit(None).cast("double"))
            folded = scoring.fold_by_player(moves, self.cfg, ("payload",))
        return parse_rejects.unionByName(parse_ops.speed_rejects(folded.where(~F.col("accepted")), self.cfg.speed_limit_kmh))


def parse_movements(spark: SparkSession, base: str) -> DataFrame:
    return MovementPipeline(spark, base).parsed_moves().drop("payload")


def parse_environment(spark: SparkSession, base: str) -> DataFrame:
    return MovementPipeline(spark, base).parsed_env().drop("payload")


def dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """All rejected messages, appended to a table split by day."""
    rejects = MovementPipeline(spark, base).dead_letters()
    tables = Versions(spark, scratch_path(spark, "dead-letters"))
    tables.write(0, lambda: {"dead_letter": rejects}, {"dead_letter": "processed_at"})
    return tables.all_rows("dead_letter", rejects.schema)


def speed_gate(spark: SparkSession, base: str) -> DataFrame:
    p = MovementPipeline(spark, base)
    return scoring.speed_gate(p.usable_moves(), p.cfg)


def trajectory_legs(spark: SparkSession, base: str) -> DataFrame:
    p = MovementPipeline(spark, base)
    return scoring.trajectory_legs(parse_ops.movements(p.parsed_moves()), p.cfg)


def gps_steps(spark: SparkSession, base: str) -> DataFrame:
    p = MovementPipeline(spark, base)
    return scoring.gps_steps(parse_ops.movements(p.parsed_moves()), p.cfg)


def attach_multiplier(spark: SparkSession, base: str) -> DataFrame:
    p = MovementPipeline(spark, base)
    moves = parse_ops.movements(p.parsed_moves()).select("seq", "ts")
    out = scoring.attach_multiplier_event_time(moves, p.readings())
    return out.select("seq", "ts", "air", "weather", "env_multiplier")


def score_movements(spark: SparkSession, base: str) -> DataFrame:
    return MovementPipeline(spark, base).history()


def latest_multiplier(spark: SparkSession, base: str) -> DataFrame:
    return env_ops.latest_multiplier(MovementPipeline(spark, base).readings())


def weather_multiplier(spark: SparkSession, base: str) -> DataFrame:
    return env_ops.weather_multiplier(MovementPipeline(spark, base).parsed_env())


def air_multiplier(spark: SparkSession, base: str) -> DataFrame:
    return env_ops.air_multiplier(MovementPipeline(spark, base).parsed_env())


def balance_deltas(spark: SparkSession, base: str) -> DataFrame:
    return reports.balance_deltas(MovementPipeline(spark, base).history())


def upsert_balances(spark: SparkSession, base: str) -> DataFrame:
    """Player balances after all scored movements, committed as a version of the players table."""
    p = MovementPipeline(spark, base)
    tables = Versions(spark, scratch_path(spark, "balances"))
    players = read_table(spark, base, "players")
    tables.write(0, lambda: {"players": reports.upsert_balances(players, reports.balance_deltas(p.history()))})
    return tables.latest("players")


def top_steps_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_steps_month(MovementPipeline(spark, base).history(), REPORT_AS_OF)


def top_rainy_days(spark: SparkSession, base: str) -> DataFrame:
    p = MovementPipeline(spark, base)
    return reports.top_rainy_days(p.history(), p.readings())


def top_bad_air(spark: SparkSession, base: str) -> DataFrame:
    p = MovementPipeline(spark, base)
    return reports.top_bad_air(p.history(), p.readings())


def user_history(spark: SparkSession, base: str) -> DataFrame:
    return reports.user_history(MovementPipeline(spark, base).history(), REPORT_AS_OF)


def recent_rejects(spark: SparkSession, base: str) -> DataFrame:
    return reports.recent_rejects(MovementPipeline(spark, base).dead_letters(), REPORT_AS_OF)


# Streaming and backfill jobs ----------------------------------------------------------


def movement_scoring_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the scoring stream over the topics to their end; return the history it wrote."""
    from stridegrid.streaming import jobs

    out = scratch_path(spark, "movement-stream")
    jobs.run_movement_scoring_stream(spark, base, out, players=read_table(spark, base, "players"))
    jobs.finish_movement_scoring(spark, out)
    return jobs.scoring_history(spark, out)


def environment_stream(spark: SparkSession, base: str) -> DataFrame:
    from stridegrid.streaming import jobs

    out = scratch_path(spark, "environment-stream")
    jobs.run_environment_stream(spark, base, out)
    return jobs.environment_history(spark, out).select(
        "seq", "ts", "type", "multiplier", "raw_payload", "processed_at", "window_start"
    )


def multiplier_stream(spark: SparkSession, base: str) -> DataFrame:
    from stridegrid.streaming import jobs

    out = scratch_path(spark, "multiplier-stream")
    jobs.run_multiplier_stream(spark, base, out)
    return spark.read.parquet(f"{out}/multiplier")


def rescore_history(spark: SparkSession, base: str) -> DataFrame:
    """Batch backfill: rescore every message and overwrite history and dead letters by day.

    Partitions are overwritten dynamically, so a second run over the same topics rewrites
    the same days with the same rows and never duplicates them.
    """

    out = scratch_path(spark, "rescore")
    p = MovementPipeline(spark, base)
    write_backfill(spark, p, out)
    return spark.read.parquet(f"{out}/history").select(
        "seq", "player_id", "ts", "steps_delta", "distance_m", "speed_kmh", "env_multiplier",
        "armies_earned", "armies_today_after", "capped", "processed_at",
    )


def write_backfill(spark: SparkSession, p: "MovementPipeline", out: str) -> None:
    folded = p.folded(with_payload=True)
    folded = stored(folded.withColumn("payload", F.when(~F.col("accepted"), F.col("payload"))), "scored-movements")
    hist = scoring.to_history(folded.where("accepted")).withColumn("day", F.to_date("ts"))
    hist.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out}/history")
    dead = p.dead_letters(folded).withColumn("day", F.to_date("processed_at"))
    dead.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out}/dead_letter")
    env = parse_ops.parse_environment(p.raw_env()).where(F.col("reason").isNull()).select(
        "seq", "ts", "type", "multiplier", F.col("payload").alias("raw_payload"), F.col("publish_ts").alias("processed_at"),
    ).withColumn("day", F.to_date("ts"))
    env.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out}/environment")


def archive_lines(raw: DataFrame, topic) -> DataFrame:
    """``(topic, seq, line)``: the payload when it is JSON, else ``{"raw": payload}``.

    Line breaks between the parts of a JSON text become spaces, so a message is always one line.
    """
    valid = F.expr("try_parse_json(payload)").isNotNull()
    wrapped = F.to_json(F.struct(F.col("payload").alias("raw")))
    line = F.when(valid, F.regexp_replace("payload", r"[\r\n]+", " ")).otherwise(wrapped)
    return raw.select(topic.alias("topic"), "seq", line.alias("line")).dropDuplicates(["topic", "seq"])


def archive_topics(p: MovementPipeline, out: str) -> DataFrame:
    """Write both topics as JSON lines below ``out``, one text folder per topic; returns the lines."""
    moves = archive_lines(p.raw_moves(), F.lit("movements"))
    lines = stored(moves.unionByName(archive_lines(p.raw_env(), F.col("topic"))), "archive-lines")
    lines.select("topic", "line").write.partitionBy("topic").text(out)
    return lines


def archive_events(spark: SparkSession, base: str) -> DataFrame:
    """Archive both topics as JSON lines."""
    return archive_topics(MovementPipeline(spark, base), scratch_path(spark, "archive"))


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    """Archive both topics, then replay the archive as a stream: ``(topic, value)`` of each message."""
    from stridegrid.streaming import jobs

    archive, out = scratch_path(spark, "archive"), scratch_path(spark, "replay")
    archive_topics(MovementPipeline(spark, base), archive)
    jobs.run_replay(spark, archive, out)
    return jobs.replayed(spark, out)
