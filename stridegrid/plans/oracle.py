"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state. The tables
are registered as views under their names; tests compare each job with its SQL."""

from stridegrid.operators import players, territory

ORACLE_SQL: dict[str, str] = {
    "player_state": players.PLAYER_STATE_SQL,
    "leaderboard": players.LEADERBOARD_SQL,
    "clan_summary": players.CLAN_SUMMARY_SQL,
    "turn_bonus": players.TURN_BONUS_SQL,
    "location_state": players.LOCATION_STATE_SQL,
    "open_battles": players.OPEN_BATTLES_SQL,
    "step_history": players.STEP_HISTORY_SQL,
    "territory_standings": territory.TERRITORY_STANDINGS_SQL,
}
