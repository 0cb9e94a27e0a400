"""City-wide environment multipliers: current values and recomputation from raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridegrid.config import WEATHER_BASE, DEFAULT_CONFIG, GameConfig
from stridegrid.functions.numeric import clamp, round_half_up


def latest_multiplier(rdg: DataFrame, cfg: GameConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: latest air and weather readings by ``(ts, seq)`` and their clamped product."""
    order = F.struct("ts", "seq")
    val = F.struct("multiplier", "ts")
    agg = rdg.agg(
        F.max_by(F.when(F.col("type") == "air_quality", val), F.when(F.col("type") == "air_quality", order)).alias("a"),
        F.max_by(F.when(F.col("type") == "weather", val), F.when(F.col("type") == "weather", order)).alias("w"),
    )
    air = F.coalesce(F.col("a.multiplier"), F.lit(cfg.neutral_multiplier))
    weather = F.coalesce(F.col("w.multiplier"), F.lit(cfg.neutral_multiplier))
    return agg.select(
        air.alias("air"),
        weather.alias("weather"),
        round_half_up(clamp(air * weather, cfg.combined_min, cfg.combined_max), 3).alias("combined"),
        F.col("a.ts").alias("air_ts"),
        F.col("w.ts").alias("weather_ts"),
    )


def _payload_number(path: str):
    t = F.expr(f"schema_of_variant(variant_get(try_parse_json(payload), '{path}'))")
    v = F.expr(f"try_variant_get(try_parse_json(payload), '{path}', 'double')")
    return F.when(t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"), v)


def _payload_string(path: str):
    t = F.expr(f"schema_of_variant(variant_get(try_parse_json(payload), '{path}'))")
    v = F.expr(f"try_variant_get(try_parse_json(payload), '{path}', 'string')")
    return F.when(t == "STRING", v)


def weather_base(main) -> "F.Column":
    pairs = []
    for k, v in WEATHER_BASE.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), main), F.lit(1.0))


def weather_multiplier(parsed_env: DataFrame) -> DataFrame:
    """Recomputed weather multiplier next to the published one, per weather reading."""
    rows = parsed_env.where(F.col("reason").isNull() & (F.col("type") == "weather")).select(
        "seq", "ts", _payload_string("$.weather_main").alias("weather_main"),
        _payload_number("$.temp_c").alias("temp_c"), F.col("multiplier").alias("published"),
    )
    extreme = F.coalesce((F.col("temp_c") > 35) | (F.col("temp_c") < 5), F.lit(False))
    raw = weather_base(F.col("weather_main")) - F.when(extreme, F.lit(0.2)).otherwise(F.lit(0.0))
    computed = round_half_up(clamp(raw, 0.6, 1.5), 3)
    return rows.withColumn("computed", computed).select(
        "seq", "ts", "weather_main", "temp_c", "computed", "published",
        (F.abs(F.col("computed") - F.col("published")) < 0.0005).alias("agrees"),
    )


def air_multiplier(parsed_env: DataFrame) -> DataFrame:
    """Recomputed air multiplier ``1.5 - (aqi - 1) x 0.225`` next to the published one."""
    rows = parsed_env.where(F.col("reason").isNull() & (F.col("type") == "air_quality")).select(
        "seq", "ts", _payload_number("$.aqi").alias("_aqi"), F.col("multiplier").alias("published"),
    )
    computed = round_half_up(clamp(F.lit(1.5) - (F.col("_aqi") - 1) * F.lit(0.225), 0.6, 1.5), 3)
    return rows.withColumn("computed", computed).select(
        "seq", "ts", F.col("_aqi").cast("int").alias("aqi"), "computed", "published",
        (F.abs(F.col("computed") - F.col("published")) < 0.0005).alias("agrees"),
    )
