"""Game parameters shared by every job.

One frozen object carries the rules so that a job can be re-run with other values
without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class GameConfig:
    # Scoring of movement messages.
    steps_per_army: int = 500
    army_cap: int = 50
    step_cap: int = 30_000
    speed_limit_kmh: float = 15.0
    reset_hours: int = 24
    neutral_multiplier: float = 1.0
    earth_radius_m: float = 6_371_000.0
    # Clamp of the combined (air x weather) multiplier.
    combined_min: float = 0.36
    combined_max: float = 2.25
    # Balances.
    gold_per_steps: int = 100
    # Territory.
    max_defense: int = 40
    min_garrison: int = 2
    starting_pool: int = 30
    initial_armies_per_zone: int = 2
    min_turn_bonus: int = 6
    zones_per_bonus_army: int = 2
    win_zones: int = 40
    # Geometry.
    vertex_decimals: int = 5
    min_shared_vertices: int = 1
    # Bot heuristics.
    critical_pressure: float = 2.5
    dying_rival_zones: int = 4
    crushing_margin: int = 2
    equal_odds_draw: float = 0.5
    equal_odds_threshold: float = 0.65
    # Manual step syncs.
    sync_steps_per_power: int = 500
    sync_steps_per_gold: int = 50


DEFAULT_CONFIG = GameConfig()

# Daily missions: (mission_id, kind, target, reward_power, reward_gold).
MISSIONS = [
    ("daily_steps_1k", "steps", 1000, 10, 20),
    ("daily_steps_5k", "steps", 5000, 50, 100),
    ("conquer_zone", "zones", 1, 15, 30),
    ("conquer_3zones", "zones", 3, 30, 80),
    ("battle_today", "battles", 1, 20, 50),
]

# Shoe tiers of the profile card: (tier, minimum level, minimum lifetime steps).
SHOE_TIERS = [(1, 1, 0), (2, 3, 5000), (3, 5, 15000), (4, 8, 30000), (5, 12, 60000)]

# Base weather multiplier by the provider's main condition; anything else is 1.0.
WEATHER_BASE = {
    "Clear": 1.5,
    "Clouds": 1.2,
    "Drizzle": 1.2,
    "Rain": 0.8,
    "Thunderstorm": 0.6,
    "Snow": 0.6,
}
