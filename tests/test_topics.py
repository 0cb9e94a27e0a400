"""Topics may be stored as one file or as a folder of part files."""

from helpers import envs, iso

from stridegrid.plans.movement import environment_stream, multiplier_stream


def test_streams_read_a_topic_that_is_a_folder_of_part_files(spark, tmp_path):
    readings = [{"type": "air_quality", "ts": iso(0), "indice_multiplicador_aire": 1.2}, {"type": "weather", "ts": iso(0), "indice_multiplicador_tiempo": 0.5}]
    envs(spark, readings).repartition(2).write.parquet(f"{tmp_path}/env_messages.parquet")
    assert [tuple(r) for r in multiplier_stream(spark, str(tmp_path)).collect()] == [(1.2, 0.5, 0.6)]
    assert environment_stream(spark, str(tmp_path)).count() == 2
