import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tickloom.session import materialize, run_concurrently, get_shared_folder, staging


def local_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark).path).path)
    files = local_files(materialize(spark.range(10)))
    assert files and all(shared_dir in path.parents for path in files)


def test_staging_cleans_up_only_its_own_tables(spark):
    materialized_df = materialize(spark.range(10))
    with pytest.raises(OSError), staging(spark) as stage:
        staged_files = local_files(stage(materialized_df))
        raise OSError("load failed")
    assert staged_files and not any(path.exists() for path in staged_files)
    assert materialized_df.count() == 10


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def slow_action():
        time.sleep(0.3)
        finished.append(True)

    with pytest.raises(OSError):
        run_concurrently(spark, [Mock(side_effect=OSError()), slow_action])
    assert finished
