"""Expiry of published versions."""

import datetime as dt
import os

from barometer.session import new_work_dir
from barometer.streaming.versioned import VersionedTables


def _versions(root):
    return sorted(int(name[2:]) for name in os.listdir(root) if name.startswith("v="))


def test_a_long_run_keeps_few_versions(spark):
    root = new_work_dir(spark, "versions")
    earlier = VersionedTables(spark, root)
    earlier.commit(0, {"t": spark.range(1)})
    tables = VersionedTables(spark, root, keep_for=dt.timedelta(0))
    for version in range(1, 7):
        tables.commit(version, {"t": spark.range(version)})
        assert tables.read("t", "id long").count() == version
        assert tables.read("t", "id long", version - 1).count() == max(version - 1, 1)  # a replay starts from it
    assert _versions(root) == [0, 5, 6]  # another writer's version stays
    patient = VersionedTables(spark, root)
    for version in range(7, 10):
        patient.commit(version, {"t": spark.range(version)})
    assert _versions(root) == [0, 5, 6, 7, 8, 9]  # within an hour, all may still be read
