"""Test shared folder configuration, versioned writes and submission files."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from reelmood.runtime import SHARED_FOLDER_SETTING, get_shared_folder
from reelmood.sources.storage import Location, Versions
from reelmood.sources.submission import read_submission, write_submission
from tests.made_up_tables import write_table


def test_shared_folder_is_read_from_session_config(spark):
    assert get_shared_folder(spark).path.startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_shared_folder_setting_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = Versions(Location(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError):
        store.latest()
    store.publish(lambda staging_dir: (staging_dir / "value.json").write_json(1))

    def write_then_fail(staging_dir: Location) -> None:
        (staging_dir / "value.json").write_json(2)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.publish(write_then_fail)
    assert (store.latest() / "value.json").read_json() == 1
    store.publish(lambda staging_dir: (staging_dir / "value.json").write_json(3))
    assert (store.latest() / "value.json").read_json() == 3


def test_submission_preserves_ids_and_overwrites_previous_output(spark, tmp_path):
    output_dir = Location(spark, str(tmp_path))
    rows = [('"1_8"', 1), (' a\\"b, c ', 0), ("#é", 1)]
    write_submission(
        spark.createDataFrame([("old", 0)], "id string, sentiment int"), output_dir
    )
    df = spark.createDataFrame(rows, "id string, sentiment int").coalesce(1)
    (csv_path,) = Path(write_submission(df, output_dir).path).glob("*.csv")
    assert csv_path.read_text() == 'id,sentiment\n"1_8",1\n a\\"b, c ,0\n#é,1\n'
    assert sorted(map(tuple, read_submission(output_dir).collect())) == sorted(rows)
