"""The state of a running game, kept in versions.

Settling orders changes zones, players, clans, battles and mission claims. Each settlement is one version: the
verdicts and all tables that it changes are committed together, and settling again under the same number
changes nothing and returns the same verdicts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stridegrid.session import scratch_path, stored
from stridegrid.sources.tables import read_table
from stridegrid.sources.versions import Versions

STATE = ("zones", "players", "clans", "battles", "mission_claims")
"""Tables that orders may change."""

State = dict[str, DataFrame]


class Board:
    """The game's tables below ``path``; ``start`` holds them as they were before the first version."""

    def __init__(self, spark: SparkSession, path: str, start: State) -> None:
        self.start = start
        self.versions = Versions(spark, path)

    @classmethod
    def of_tables(cls, spark: SparkSession, base: str, name: str) -> Board:
        """A board that starts from the tables below ``base`` and is kept in a new folder of the work folder."""
        return cls(spark, scratch_path(spark, name), {table: read_table(spark, base, table) for table in STATE})

    def state(self, before: int | None = None) -> State:
        """All tables as the last version, or the last one below ``before``, left them."""
        newest = {name: self.versions.latest(name, before) for name in STATE}
        return {name: table if table is not None else self.start[name] for name, table in newest.items()}

    def settle(self, version: int, judge: Callable[[State], DataFrame], after: Callable[[State, DataFrame], State]) -> DataFrame:
        """Judge orders on the state before ``version`` and commit the verdicts with the state ``after`` them."""
        state = self.state(version)

        def tables() -> State:
            verdicts = stored(judge(state), "verdicts")
            return {"verdicts": verdicts, **after(state, verdicts)}

        self.versions.write(version, tables)
        return self.versions.latest("verdicts", version + 1)
