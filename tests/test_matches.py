"""Match summary on hand-worked matches."""

from stridegrid.operators.matches import match_summary


def test_wins_ties_and_missing_owners(spark):
    rows = [
        (["a", "b"], [("a", 5), ("b", 2)], 10, 60.0),
        (["a", "b"], [("a", 3), ("b", 3)], None, None),  # shared lead
        (["a", "b"], [("clan", 9), ("b", 1), (None, 4)], 20, 30.0),
        (["a"], None, 30, 90.0),
    ]
    matches = spark.createDataFrame(rows, "players array<string>, owners array<struct<owner:string,zones:bigint>>, moves long, duration_s double")
    got = {r.player_id: tuple(r)[1:] for r in match_summary(matches).collect()}
    assert got == {"a": (4, 1, 0.25, 2.0, 20.0, 60.0), "b": (3, 0, 0.0, 2.0, 15.0, 45.0)}
