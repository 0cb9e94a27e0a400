"""Jobs over the game's entity tables: players, clans, zones, battles, syncs, orders,
tracker feeds and district geometry. Each takes ``(spark, base)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridegrid.operators import matches
from stridegrid.operators import environment as env_ops
from stridegrid.operators import parse as parse_ops
from stridegrid.operators import players as P
from stridegrid.operators import saves, sources
from stridegrid.operators import settlement as S
from stridegrid.operators import spatial as G
from stridegrid.operators import territory as TR
from stridegrid.operators import tracker as TK
from stridegrid.plans.board import Board
from stridegrid.plans.movement import REPORT_AS_OF, MovementPipeline
from stridegrid.schemas import INGEST_MARKERS, INGESTED_EVENTS
from stridegrid.session import scratch_path, stored
from stridegrid.sources.tables import read_table, spread
from stridegrid.sources.versions import Versions

TODAY = dt.date(2026, 5, 31)


def _t(spark, base, name) -> DataFrame:
    return read_table(spark, base, name)


# Players, clans, battles -------------------------------------------------------------

def player_state(spark: SparkSession, base: str) -> DataFrame:
    return P.player_state(_t(spark, base, "players"))


def leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return P.leaderboard(_t(spark, base, "players"))


def step_history(spark: SparkSession, base: str) -> DataFrame:
    return P.step_history(_t(spark, base, "step_syncs"))


def clan_summary(spark: SparkSession, base: str) -> DataFrame:
    return P.clan_summary(_t(spark, base, "clans"), _t(spark, base, "players"))


def step_rewards(spark: SparkSession, base: str) -> DataFrame:
    """Credits of manual syncs; players and clans with the credits added are committed to a board."""
    return Board.of_tables(spark, base, "step-rewards").settle(
        0,
        lambda state: P.step_rewards(_t(spark, base, "step_syncs"), state["players"], state["clans"]),
        lambda state, rewards: dict(zip(("players", "clans"), P.apply_step_rewards(state["players"], state["clans"], rewards), strict=True)),
    )


def turn_bonus(spark: SparkSession, base: str) -> DataFrame:
    return P.turn_bonus(_t(spark, base, "players"), _t(spark, base, "zones"))


def starting_armies(spark: SparkSession, base: str) -> DataFrame:
    return P.starting_armies(_t(spark, base, "players"), _t(spark, base, "zones"), _t(spark, base, "step_syncs"), TODAY)


def player_profile(spark: SparkSession, base: str) -> DataFrame:
    return P.player_profile(_t(spark, base, "players"), REPORT_AS_OF)


def mission_progress(spark: SparkSession, base: str) -> DataFrame:
    return P.mission_progress(
        _t(spark, base, "players"), _t(spark, base, "step_syncs"), _t(spark, base, "zones"),
        _t(spark, base, "battles"), _t(spark, base, "mission_claims"), TODAY,
    )


def location_state(spark: SparkSession, base: str) -> DataFrame:
    return P.location_state(_t(spark, base, "zones"))


def open_battles(spark: SparkSession, base: str) -> DataFrame:
    return P.open_battles(_t(spark, base, "battles"), REPORT_AS_OF)


def battle_history(spark: SparkSession, base: str) -> DataFrame:
    return P.battle_history(_t(spark, base, "battles"), _t(spark, base, "zones"))


def battle_outlook(spark: SparkSession, base: str) -> DataFrame:
    return P.battle_outlook(_t(spark, base, "battles"), _t(spark, base, "zones"))


def encode_step_events(spark: SparkSession, base: str) -> DataFrame:
    return P.encode_step_events(_t(spark, base, "step_syncs"))


def encode_battle_events(spark: SparkSession, base: str) -> DataFrame:
    return P.encode_battle_events(_t(spark, base, "battles"))


# Tracker feeds -----------------------------------------------------------------------

def flatten_tracker_feeds(spark: SparkSession, base: str) -> DataFrame:
    return TK.flatten_tracker_feeds(_t(spark, base, "tracker_feeds"))


def resolve_players(spark: SparkSession, base: str) -> DataFrame:
    flat = TK.flatten_tracker_feeds(_t(spark, base, "tracker_feeds"))
    return TK.resolve_players(flat, _t(spark, base, "tracker_names")).select("feed_id", "pos", "tracker_user", "player_id")


def estimate_steps(spark: SparkSession, base: str) -> DataFrame:
    return TK.estimate_steps(_t(spark, base, "tracker_feeds"))


def skip_ingested(spark: SparkSession, base: str) -> DataFrame:
    return TK.skip_ingested(_t(spark, base, "tracker_feeds"))


def ingest_feeds(tables: Versions, version: int, feeds: DataFrame, names: DataFrame, force: bool = False) -> bool:
    """Turn new tracker feeds into movement events and topic messages, once per user and date.

    What was ingested before is read from the ``markers`` of earlier versions. ``force`` takes all feeds again;
    their events then stand in for the earlier ones of the same user and date.
    """
    run = F.lit(version).cast("long").alias("run")

    def made() -> dict[str, DataFrame]:
        done = tables.all_rows("markers", INGEST_MARKERS, before=version)
        markers = stored(TK.skip_ingested(feeds, done, force), "markers")
        events = stored(TK.tracker_events(feeds, names, markers), "tracker-events")
        return {"markers": markers.select("*", run), "events": events.select("*", run), "messages": TK.encode_movement_events(events)}

    return tables.write(version, made, {"events": "ts"})


def ingested_events(tables: Versions) -> DataFrame:
    """The events that count: for each user and date, those of the last run that took it."""
    last = tables.all_rows("markers", INGEST_MARKERS).groupBy("user", "date").agg(F.max_by(F.struct("feed_id", "run"), F.struct("run", "feed_id")).alias("m"))
    return tables.all_rows("events", INGESTED_EVENTS).join(last.select("m.*"), ["feed_id", "run"], "left_semi").drop("run")


def tracker_daily_ingest(spark: SparkSession, base: str) -> DataFrame:
    tables = Versions(spark, scratch_path(spark, "tracker-ingest"))
    ingest_feeds(tables, 0, _t(spark, base, "tracker_feeds"), _t(spark, base, "tracker_names"))
    return ingested_events(tables)


def score_all_sources(spark: SparkSession, base: str) -> DataFrame:
    pipeline, feeds = MovementPipeline(spark, base), _t(spark, base, "tracker_feeds")
    tracked = TK.tracker_events(feeds, _t(spark, base, "tracker_names"), TK.skip_ingested(feeds))
    # Without the payload, which the source is read from already, copies are dropped at little cost.
    moves = parse_ops.movements(parse_ops.parse_movements(pipeline.raw_moves(), distinct=False, source=True)).drop("payload").dropDuplicates(["seq"])
    events = sources.all_events(moves, _t(spark, base, "step_syncs"), tracked, feeds)
    return sources.score_all_sources(events, pipeline.readings(), pipeline.cfg)


# Geometry and territory --------------------------------------------------------------

def _matched(spark, base) -> DataFrame:
    geom = G.read_zone_geometry(_t(spark, base, "district_features"))
    return G.match_zone_geometry(geom, _t(spark, base, "zones"))


def _geo(spark, base) -> DataFrame:
    return G.zone_geometry(_matched(spark, base))


def _edges(spark, base) -> DataFrame:
    return G.zone_adjacency(_geo(spark, base))


def read_zone_geometry(spark: SparkSession, base: str) -> DataFrame:
    return G.read_zone_geometry(_t(spark, base, "district_features"))


def match_zone_geometry(spark: SparkSession, base: str) -> DataFrame:
    return _matched(spark, base).select("zone_key", "zone_id", "owner", "armies")


def zone_centroids(spark: SparkSession, base: str) -> DataFrame:
    return G.zone_centroids(_geo(spark, base))


def zone_adjacency(spark: SparkSession, base: str) -> DataFrame:
    return _edges(spark, base)


def adjacency_stats(spark: SparkSession, base: str) -> DataFrame:
    return G.adjacency_stats(_edges(spark, base))


def zone_neighbour_lists(spark: SparkSession, base: str) -> DataFrame:
    return G.neighbour_lists(_edges(spark, base))


def _fixes(spark, base, *more: str) -> DataFrame:
    moves = parse_ops.movements(MovementPipeline(spark, base).parsed_moves())
    return moves.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("seq", "latitude", "longitude", *more)


def locate_points(spark: SparkSession, base: str) -> DataFrame:
    return G.locate_points(_fixes(spark, base), _geo(spark, base), _t(spark, base, "zones"))


def encode_location_events(spark: SparkSession, base: str) -> DataFrame:
    located = G.locate_points(_fixes(spark, base, "player_id", "ts"), _geo(spark, base), _t(spark, base, "zones"))
    return P.encode_location_events(located)


def nearest_zone(spark: SparkSession, base: str) -> DataFrame:
    return G.nearest_zone(_fixes(spark, base), G.zone_centroids(_geo(spark, base)))


def territory_bounds(spark: SparkSession, base: str) -> DataFrame:
    return G.territory_bounds(_t(spark, base, "zones"), _geo(spark, base))


def seed_candidates(spark: SparkSession, base: str) -> DataFrame:
    return G.seed_candidates(G.zone_centroids(_geo(spark, base)))


def seed_neighbourhoods(spark: SparkSession, base: str) -> DataFrame:
    _ensure_dir(spark)
    cents = G.zone_centroids(_geo(spark, base)).checkpoint()
    return G.seed_neighbourhoods(G.seed_candidates(cents), cents)


def apply_assignments(spark: SparkSession, base: str) -> DataFrame:
    _ensure_dir(spark)
    geo = _geo(spark, base).checkpoint()
    cents = G.zone_centroids(geo)
    cands = G.seed_candidates(cents).checkpoint()
    hoods = G.seed_neighbourhoods(cands, cents)
    return G.apply_assignments(_t(spark, base, "zones"), geo, cands, hoods)


def zone_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    hist = MovementPipeline(spark, base).history()
    pts = hist.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located = G.locate_points(pts, _geo(spark, base), _t(spark, base, "zones"))
    return G.zone_daily_activity(located)


def territory_standings(spark: SparkSession, base: str) -> DataFrame:
    return TR.territory_standings(_t(spark, base, "zones"))


def border_pressure(spark: SparkSession, base: str) -> DataFrame:
    return TR.border_pressure(_t(spark, base, "zones"), _edges(spark, base))


def expansion_targets(spark: SparkSession, base: str) -> DataFrame:
    return TR.expansion_targets(_t(spark, base, "zones"), _edges(spark, base))


def attack_options(spark: SparkSession, base: str) -> DataFrame:
    return TR.attack_options(_t(spark, base, "zones"), _edges(spark, base))


def frontier_strongholds(spark: SparkSession, base: str) -> DataFrame:
    return TR.frontier_strongholds(_t(spark, base, "zones"), _edges(spark, base))


def recommend_actions(spark: SparkSession, base: str) -> DataFrame:
    _ensure_dir(spark)
    edges = _edges(spark, base).checkpoint()
    return TR.recommend_actions(_t(spark, base, "zones"), edges, _t(spark, base, "players"), _t(spark, base, "clans"))


# Settlement ---------------------------------------------------------------------------

def settle_placements(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts on placements; zones and players after them are committed to a board."""
    combined = env_ops.latest_multiplier(MovementPipeline(spark, base).readings())
    out = Board.of_tables(spark, base, "placements").settle(
        0,
        lambda state: S.settle_placements(_t(spark, base, "game_orders"), state["zones"], state["players"], combined),
        lambda state, settled: dict(zip(("zones", "players"), S.after_placements(state["zones"], state["players"], settled), strict=True)),
    )
    return out.select("order_id", "status", "effective", "new_defense", "new_owner", "power_after")


def settle_fortifications(spark: SparkSession, base: str) -> DataFrame:
    out = S.settle_fortifications(_t(spark, base, "game_orders"), _t(spark, base, "zones"), _t(spark, base, "players"))
    return out.select("order_id", "status", "source_after", "target_after", "target_owner")


def settle_claims(spark: SparkSession, base: str) -> DataFrame:
    out = S.settle_claims(_t(spark, base, "game_orders"), _t(spark, base, "zones"), _t(spark, base, "players"))
    return out.select("order_id", "status", "new_owner", "new_defense")


def _validated(spark, base) -> DataFrame:
    return S.validate_attacks(_t(spark, base, "game_orders"), _t(spark, base, "zones"), _t(spark, base, "players"), _edges(spark, base))


def validate_attacks(spark: SparkSession, base: str) -> DataFrame:
    return _validated(spark, base).select("order_id", "status")


def settle_combat(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes of valid attacks; zones and battles after them are committed to a board."""
    out = Board.of_tables(spark, base, "combat").settle(
        0,
        lambda state: S.settle_combat(_validated(spark, base)),
        lambda state, settled: dict(zip(("zones", "battles"), S.after_combat(state["zones"], state["battles"], settled), strict=True)),
    )
    return out.select("order_id", "status", "attacker_losses", "defender_losses", "conquered", "source_after", "target_after")


def resolve_battles(board: Board, version: int, as_of: dt.datetime) -> DataFrame:
    """Resolve the battles of a board that have ended by ``as_of``; those resolved before stay as they are."""
    return board.settle(
        version,
        lambda state: S.settle_expired_battles(state["battles"], state["zones"], as_of),
        lambda state, settled: dict(zip(("battles", "zones"), S.after_expired_battles(state["battles"], state["zones"], settled), strict=True)),
    )


def settle_expired_battles(spark: SparkSession, base: str) -> DataFrame:
    return resolve_battles(Board.of_tables(spark, base, "expired-battles"), 0, REPORT_AS_OF).drop("zone_id")


def settle_mission_claims(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts on mission claims; players and claims after them are committed to a board."""
    orders, syncs = _t(spark, base, "game_orders"), _t(spark, base, "step_syncs")
    out = Board.of_tables(spark, base, "mission-claims").settle(
        0,
        lambda state: S.settle_mission_claims(orders, state["players"], syncs, state["zones"], state["battles"], state["mission_claims"]),
        lambda state, settled: dict(zip(("players", "mission_claims"), S.after_mission_claims(state["players"], state["mission_claims"], settled), strict=True)),
    )
    return out.select("order_id", "status", "reward_power", "reward_gold")


def _ensure_dir(spark) -> bool:
    from stridegrid.session import work_dir

    work_dir(spark)
    return True


def settle_orders(board: Board, version: int, orders: DataFrame, combined: DataFrame, edges: DataFrame, syncs: DataFrame) -> DataFrame:
    """Settle one round of mixed orders on a board: ``(order_id, kind, status)`` of each."""
    after = {}

    def judge(state: dict[str, DataFrame]) -> DataFrame:
        statuses, changed = S.settle_order_book(orders, state, combined, edges, syncs)
        after.update(changed)
        return statuses

    return board.settle(version, judge, lambda state, statuses: after)


def settle_order_book(spark: SparkSession, base: str) -> DataFrame:
    combined = env_ops.latest_multiplier(MovementPipeline(spark, base).readings())
    _ensure_dir(spark)
    board = Board.of_tables(spark, base, "order-book")
    return settle_orders(board, 0, _t(spark, base, "game_orders"), combined, _edges(spark, base).checkpoint(), _t(spark, base, "step_syncs"))


def match_summary(spark: SparkSession, base: str) -> DataFrame:
    return matches.match_summary(read_table(spark, base, "match_logs"))


def load_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Load all saved games into tables and put the newest one on the board; returns what each save gave.

    The board's version holds ``users``, ``owned_zones``, ``balances`` and ``saved_battles`` of all saves
    beside the state that the newest one restores.
    """
    read = stored(saves.read_saves(spread(_t(spark, base, "game_snapshots"))), "saves")

    def after(state: dict[str, DataFrame], report: DataFrame) -> dict[str, DataFrame]:
        users, held, battles = saves.saved_users(read), saves.saved_zones(read, state["zones"]), saves.saved_battles(read)
        tables = {"users": users, "owned_zones": held, "balances": saves.saved_balances(users), "saved_battles": battles}
        return tables | saves.restored(state, saves.newest(read), users, held, battles)

    judge = lambda state: saves.load_report(read, saves.saved_users(read), saves.saved_zones(read, state["zones"]), saves.saved_battles(read))
    return Board.of_tables(spark, base, "saved-games").settle(0, judge, after)
