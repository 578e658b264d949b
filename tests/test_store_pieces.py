"""File bodies reach the tokenizer in small pieces and are whole there again."""

import pandas as pd

from tablebridge.sources import store


def test_python_gets_a_few_megabytes_at_a_time(spark):
    files = spark.createDataFrame([("f", b"x" * 30_000_000)], "path string, body binary")

    def measure(batches):
        for b in batches:
            yield pd.DataFrame({"n": [b.body.str.len().sum()]})

    sizes = store._in_pieces(files).mapInPandas(measure, "n long")
    assert max(r.n for r in sizes.collect()) < 12_000_000


def test_bodies_travel_in_pieces_and_come_out_whole(spark):
    sizes = [0, 1, store.PIECE - 4, store.PIECE - 3, 5 * store.PIECE, 300_000]
    bodies = {f"f{i}": b"a\n" + b"x" * n + b"\n" for i, n in enumerate(sizes)} | {"none": None, "empty": b""}
    files = spark.createDataFrame(list(bodies.items()), "path string, body binary")
    pieces = store._in_pieces(files).selectExpr("max(octet_length(body)) AS longest", "count(path) AS n_files").first()
    assert (pieces.longest, pieces.n_files) == (store.PIECE, len(bodies))
    values = {r.path: r.value for r in store.field_rows(files.coalesce(1)).collect()}
    assert values == {f"f{i}": "x" * n for i, n in enumerate(sizes) if n}
    facts = {r.path: (r.empty_file, r.n_records) for r in store.file_facts(files).collect()}
    assert facts == {p: (not b, None if not b else int(len(b) > 3)) for p, b in bodies.items()}


def test_standalone_files_and_folder_parts_are_typed_whole(spark):
    # Records that cross the ends of pieces, quotes and all.
    texts = [f'"{i},{"x" * 700}"' for i in range(40)]
    body = "\n".join(["n,t", *(f"{i},{t}" for i, t in enumerate(texts))]).encode()
    want = {(i, "n", "bigint", str(i)) for i in range(40)} | {(i, "t", "string", t.strip('"')) for i, t in enumerate(texts)}
    file = spark.createDataFrame([("f", body)], "path string, body binary")
    assert {tuple(r)[1:] for r in store.typed_rows(file).collect()} == want
    plan = file.selectExpr("'d' AS folder", "path", "body", "5L AS offset", "array('n', 't') AS folder_columns", "array('bigint', 'string') AS folder_types")
    assert {(r.row_id - 5, r.column_name, r.col_type, r.value) for r in store.planned_rows(plan).collect()} == want
