"""Retiring tables in another session than the one that published them.  The logs are made up for the tests."""

import pytest

from tablebridge import drop_table, publish_table, register_table, storage, write_csv
from tablebridge.catalog.tables import fresh_database

PUSH = "request_id long, target string, reply string, requested_at long, db_name string, table_name string, frame_id long"
ACTION = "action_id long, action string, db_name string, table_name string, acted_at long"


@pytest.mark.parametrize("own", [True, False])
def test_only_published_data_is_deleted(spark, scratch, own):
    db, data = fresh_database(spark, scratch), spark.range(3)
    if own:
        publish_table(spark, data, "t", root=f"{scratch}/it's", db=db)
    else:
        register_table(spark, write_csv(data, f"{scratch}/files", header=False), "t", data.schema, db=db)
    folder = spark.table(f"{db}.t").inputFiles()[0].rsplit("/", 1)[0]
    assert drop_table(spark.newSession(), "t", db=db)
    assert storage.exists(spark, folder) != own
