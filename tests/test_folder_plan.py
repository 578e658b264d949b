"""The plan of an export folder: one thin row per part, and one row per folder for its columns."""

import datetime as dt

from tablebridge.plans.store_csv import committed_parts, conflicts, folder_plan, load_folders, standalone_files


def test_columns_and_types_stand_once_per_folder(spark):
    at, folder = dt.datetime(2024, 1, 1), "/s/a.csv"
    parts = [b"x,y\n1,2\n3,4\n", b"", b"z,x\nt,5\n", b"x,y\n6,\n", b"y,w\n7.5,8\n"]
    rows = [(f"{folder}/p{i}.csv", folder, f"p{i}.csv", False, at, body) for i, body in enumerate(parts)]
    rows += [(folder, "/s", "a.csv", True, at, None), (f"{folder}/_SUCCESS", folder, "_SUCCESS", False, at, b"")]
    listing = spark.createDataFrame(rows, "path string, parent string, name string, is_dir boolean, modified_at timestamp_ntz, body binary")
    plan, columns, facts, failed = folder_plan(listing)
    # Every part's row goes to every task, so it must not repeat what is known of the folder.
    assert sorted(map(tuple, plan.select("folder", "path", "offset").collect())) == [
        (folder, f"{folder}/p{i}.csv", n) for i, n in enumerate([0, 2, 2, 3, 4])]
    assert plan.columns == ["folder", "path", "offset"]
    assert [tuple(r) for r in columns.collect()] == [(folder, ["x", "y", "z", "w"], ["bigint", "double", "string", "bigint"])]
    assert [(r.n_parts, r.t_rows, r.reason) for r in facts.collect()] == [(5, 5, None)] and failed.isEmpty()
    loaded = {(r.row_id, r.column_name): r.value for r in load_folders(listing).collect()}
    assert len(loaded) == 20 and {k: v for k, v in loaded.items() if v is not None} == {
        (0, "x"): "1", (0, "y"): "2", (1, "x"): "3", (1, "y"): "4", (2, "z"): "t", (2, "x"): "5", (3, "x"): "6", (4, "y"): "7.5", (4, "w"): "8"}
    assert [(r.column_name, r.part_types, r.folder_type) for r in conflicts(listing).collect()] == [("y", ["bigint", "double"], "double")]


def test_bodies_stay_where_they_are_read(spark, capsys):
    at = dt.datetime(2024, 1, 1)
    rows = [("/s/a.csv", "/s", "a.csv", True, at, None), ("/s/a.csv/p.csv", "/s/a.csv", "p.csv", False, at, b"x\n1\n"),
            ("/s/a.csv/_SUCCESS", "/s/a.csv", "_SUCCESS", False, at, b""), ("/u/b.csv", "/u", "b.csv", False, at, b"x\n2\n")]
    listing = spark.createDataFrame(rows, "path string, parent string, name string, is_dir boolean, modified_at timestamp_ntz, body binary")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for files, path in ((standalone_files(listing), "/u/b.csv"), (committed_parts(listing), "/s/a.csv/p.csv")):
            assert [r.path for r in files.collect()] == [path]
            files.explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
