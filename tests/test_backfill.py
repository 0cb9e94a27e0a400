"""The backfill scores all movements once for both tables that it writes."""

from helpers import envs, iso, moves

from stridegrid.operators import scoring
from stridegrid.plans import movement


def test_movements_are_scored_once(spark, tmp_path, monkeypatch):
    fixes = [{"player_id": "p", "ts": iso(60 * i), "latitude": 40.0 + far, "longitude": -3.7, "steps_delta": 100} for i, far in enumerate((0, 0.0003, 1))]
    moves(spark, fixes).write.parquet(f"{tmp_path}/move_messages.parquet")
    envs(spark, []).write.parquet(f"{tmp_path}/env_messages.parquet")
    pipeline = movement.MovementPipeline(spark, str(tmp_path))
    expected = {r.seq: r.raw_payload for r in pipeline.dead_letters().collect()}
    calls, fold = [], scoring.fold_by_player
    monkeypatch.setattr(scoring, "fold_by_player", lambda *a, **k: calls.append(1) or fold(*a, **k))
    movement.write_backfill(spark, pipeline, f"{tmp_path}/out")
    assert len(calls) == 1
    assert {r.seq: r.raw_payload for r in spark.read.parquet(f"{tmp_path}/out/dead_letter").collect()} == expected
    assert expected.keys() == {3}
    assert spark.read.parquet(f"{tmp_path}/out/history").count() == 2
