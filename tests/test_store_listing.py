"""Jobs over a small hand-built store listing."""

import datetime as dt

from tablebridge.plans import store_listing


def test_stale_folders_report_whole_idle_hours(spark):
    t0 = dt.datetime(2026, 3, 1)
    entries = [("/s/old.csv", "/s", "old.csv", True, 0), ("/s/old.csv/part-0.csv", "/s/old.csv", "part-0.csv", False, 90),
               ("/s/new.csv", "/s", "new.csv", True, 31 * 60)]
    listing = spark.createDataFrame([(path, parent, name, folder, 1, t0 + dt.timedelta(minutes=m)) for path, parent, name, folder, m in entries],
                                    "path string, parent string, name string, is_dir boolean, size_bytes long, modified_at timestamp_ntz")
    assert [tuple(r) for r in store_listing.stale_folders(listing).collect()] == [("/s/old.csv", t0 + dt.timedelta(minutes=90), 1, 29)]
