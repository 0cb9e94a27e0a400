"""Parsing of raw topic messages into typed rows with stable reject reasons.

Messages are JSON text. They are decoded once into a VARIANT and every field is read from
it with its JSON type checked, so a bad value becomes a reject reason instead of an error.
The same functions serve batch tables and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridegrid.functions.timeparse import iso_timestamp

MOVEMENT_SOURCE = "player-movements"
ENVIRONMENT_SOURCE = "environmental"

_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def decode_messages(raw: DataFrame) -> DataFrame:
    """Add the decoded payload as a VARIANT column ``_v`` (null when the text is not JSON)
    and ``_obj``, true when the payload is a JSON object. Of members with the same key, the last one counts."""
    conf, key = raw.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(key)
    conf.set(key, "true")  # read when the expression is resolved, so it is needed here only
    try:
        decoded = raw.withColumn("_v", F.expr("try_parse_json(payload)"))
    finally:
        conf.set(key, before)
    return decoded.withColumn("_obj", F.col("_v").isNotNull() & F.col("payload").rlike(r"^\s*\{"))


def extract_members(df: DataFrame, members: dict[str, str]) -> DataFrame:
    """Extract each JSON member once, in two projections: the member as a VARIANT
    (``m_{name}``, SQL null when absent) and its JSON type (``t_{name}``: STRING, BIGINT,
    DOUBLE, DECIMAL(p,s), BOOLEAN, VOID for JSON null, OBJECT<...>, ARRAY<...>)."""
    step1 = df.select("*", *[F.expr(f"variant_get(_v, '{path}')").alias(f"m_{n}") for n, path in members.items()])
    return step1.select("*", *[F.expr(f"schema_of_variant(m_{n})").alias(f"t_{n}") for n in members])


def _emit(df: DataFrame, *cols: Column) -> DataFrame:
    """Project the parsed columns through a one-row generator.

    A filter on a derived column (``reason IS NULL``) would otherwise be pushed below the
    projections with the JSON decoding inlined into every branch of the predicate, where
    conditional branches escape common-subexpression elimination and the payload is parsed
    many times per row. Predicates on generator output stay above it, so each payload is
    decoded once whatever filters the caller adds.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def _get(name: str, sql_type: str) -> Column:
    return F.expr(f"try_variant_get(m_{name}, '$', '{sql_type}')")


def _string(name: str) -> Column:
    return F.when(F.col(f"t_{name}") == "STRING", _get(name, "string"))


def _number(name: str) -> Column:
    return F.when(F.col(f"t_{name}").rlike(_NUMBER_TYPE), _get(name, "double"))


def _nonempty_text(name: str) -> Column:
    s = _string(name)
    return F.when(s != "", s)


def parse_movements(raw: DataFrame, distinct: bool = True, source: bool = False) -> DataFrame:
    """Movement messages ``(seq, publish_ts, payload)`` to typed rows with a ``reason``.

    ``reason`` is null for usable rows, else the first of ``json_decode``,
    ``invalid_field`` (not an object), ``missing_player_id`` and ``invalid_field`` (step
    value not a non-negative JSON integer). With ``distinct`` the copies of a redelivered
    message (same ``seq``) are collapsed; callers that shuffle by player anyway pass
    ``distinct=False`` and drop the copies after their own shuffle. ``source`` adds the
    message's own name of where it comes from, as ``with_source`` does.
    """
    members = {"pid": "$.player_id", "tsa": "$.timestamp", "tsb": "$.ts", "lat": "$.latitude",
               "lon": "$.longitude", "sd": "$.steps_delta", "st": "$.steps"}
    if source:
        members["src"] = "$.source"
    df = extract_members(decode_messages(raw), members)
    typed = df.select(
        "seq", "publish_ts", "payload", "_v", "_obj",
        F.when(F.col("t_pid") != "VOID", _get("pid", "string")).alias("_pid"),
        (
            F.col("t_pid").isNull() | (F.col("t_pid") == "VOID")
            | ((F.col("t_pid") == "STRING") & (_get("pid", "string") == ""))
            | (F.col("t_pid").rlike(_NUMBER_TYPE) & (_get("pid", "double") == 0))
        ).alias("_pid_missing"),
        iso_timestamp(F.coalesce(_nonempty_text("tsa"), _nonempty_text("tsb"))).alias("_ts"),
        _number("lat").alias("_lat"),
        _number("lon").alias("_lon"),
        F.when(F.col("m_sd").isNotNull(), F.col("t_sd")).when(F.col("m_st").isNotNull(), F.col("t_st")).alias("_stype"),
        F.when(F.col("m_sd").isNotNull(), _get("sd", "bigint")).when(F.col("m_st").isNotNull(), _get("st", "bigint"))
        .otherwise(F.lit(0).cast("bigint")).alias("_steps"),
        (F.col("m_sd").isNotNull() | F.col("m_st").isNotNull()).alias("_has_steps"),
        *([_string("src").alias("_source")] if source else []),
    )

    step_ok = (~F.col("_has_steps")) | (
        F.col("_stype").rlike(_INTEGER_TYPE) & F.col("_steps").isNotNull() & (F.col("_steps") >= 0)
    )
    reason = (
        F.when(F.col("_v").isNull(), "json_decode")
        .when(~F.col("_obj"), "invalid_field")
        .when(F.col("_pid_missing"), "missing_player_id")
        .when(~step_ok, "invalid_field")
    )
    obj = F.col("_obj")
    out = _emit(
        typed,
        F.col("seq"),
        F.col("publish_ts"),
        F.when(obj, F.col("_pid")).alias("player_id"),
        F.when(obj, F.coalesce(F.col("_ts"), F.col("publish_ts"))).alias("ts"),
        F.when(obj, F.col("_lat")).alias("latitude"),
        F.when(obj, F.col("_lon")).alias("longitude"),
        F.when(reason.isNull(), F.col("_steps")).alias("steps_delta"),
        reason.alias("reason"),
        F.col("payload"),
        *([F.when(obj, F.col("_source")).alias("source")] if source else []),
    )
    if distinct:
        out = out.dropDuplicates(["seq"])
    return out


def parse_environment(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Environment messages ``(seq, topic, publish_ts, payload)`` to multiplier readings.

    ``reason``: ``json_decode`` (not a JSON object), ``unsupported_type`` (type not exactly
    ``weather`` or ``air_quality``; the topic column is ignored), ``missing_multiplier``
    (the type's multiplier member absent, null or not a number), else null.
    """
    members = {"type": "$.type", "ts": "$.ts", "air": "$.indice_multiplicador_aire",
               "wx": "$.indice_multiplicador_tiempo"}
    df = extract_members(decode_messages(raw), members)
    typed = df.select(
        "seq", "publish_ts", "payload", "_obj",
        _string("type").alias("_type"),
        iso_timestamp(_nonempty_text("ts")).alias("_ts"),
        _number("air").alias("_air"),
        _number("wx").alias("_wx"),
    )

    mtype = F.col("_type")
    mult = F.when(mtype == "air_quality", F.col("_air")).when(mtype == "weather", F.col("_wx"))
    reason = (
        F.when(~F.col("_obj"), "json_decode")
        .when(mtype.isNull() | ~mtype.isin("weather", "air_quality"), "unsupported_type")
        .when(mult.isNull(), "missing_multiplier")
    )
    out = _emit(
        typed,
        F.col("seq"),
        F.col("publish_ts"),
        F.when(F.col("_obj"), mtype).alias("type"),
        F.coalesce(F.when(F.col("_obj"), F.col("_ts")), F.col("publish_ts")).alias("ts"),
        F.when(reason.isNull(), mult).alias("multiplier"),
        reason.alias("reason"),
        F.col("payload"),
    )
    if distinct:
        out = out.dropDuplicates(["seq"])
    return out


def with_source(parsed_moves: DataFrame) -> DataFrame:
    """Add ``source``: the message's own name of where it comes from, null if that is not a text."""
    named = extract_members(decode_messages(parsed_moves), {"src": "$.source"})
    return named.select(*parsed_moves.columns, _string("src").alias("source"))


def readings(parsed_env: DataFrame) -> DataFrame:
    """Accepted multiplier readings: ``(seq, publish_ts, type, ts, multiplier)``."""
    return parsed_env.where(F.col("reason").isNull()).select("seq", "publish_ts", "type", "ts", "multiplier")


def movements(parsed: DataFrame) -> DataFrame:
    """Usable movement rows (null reason)."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def _dead_letter(df: DataFrame, source: str, player_id: Column) -> DataFrame:
    return df.select(
        "seq",
        F.lit(source).alias("source"),
        "reason",
        player_id.alias("player_id"),
        F.when(F.col("reason") == "json_decode", F.substring("payload", 1, 500))
        .otherwise(F.col("payload")).alias("raw_payload"),
        F.col("publish_ts").alias("processed_at"),
    )


def movement_rejects(parsed_moves: DataFrame) -> DataFrame:
    """Dead-letter rows of the movement parser; the player is kept only when it was valid."""
    moves = parsed_moves.where(F.col("reason").isNotNull())
    pid = F.when(F.col("reason") == "invalid_field", F.col("player_id"))
    return _dead_letter(moves, MOVEMENT_SOURCE, pid)


def environment_rejects(parsed_env: DataFrame) -> DataFrame:
    env = parsed_env.where(F.col("reason").isNotNull())
    return _dead_letter(env, ENVIRONMENT_SOURCE, F.lit(None).cast("string"))


def parse_rejects(parsed_moves: DataFrame, parsed_env: DataFrame) -> DataFrame:
    """Dead-letter rows of both parsers."""
    return movement_rejects(parsed_moves).unionByName(environment_rejects(parsed_env))


def speed_rejects(gate_rejects: DataFrame, limit_kmh: float = 15.0) -> DataFrame:
    """Dead-letter rows of the anti-cheat gate; ``gate_rejects`` carries the movement columns,
    ``payload`` and the measured ``speed_kmh``."""
    reason = F.format_string(f"anti_cheat_speed:%.2fkmh>{float(limit_kmh)}", F.round("speed_kmh", 2))
    return gate_rejects.select(
        "seq",
        F.lit(MOVEMENT_SOURCE).alias("source"),
        reason.alias("reason"),
        "player_id",
        F.col("payload").alias("raw_payload"),
        F.col("publish_ts").alias("processed_at"),
    )
