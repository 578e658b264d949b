"""The stages of the corpus pipeline on small made-up documents, odd rows and clashing columns included."""

import random
from collections import Counter

import pytest

import corpus_pipeline

# Names that the stages use inside.
EXTRA = ["score", "suspect", "_row", "row_id", "times", "epoch", "component", "digest", "Text_sha256", "size", "n"]


def words(rnd, n):
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    from tablebridge import workspace
    rnd, path = random.Random(2), workspace.new_dir(spark, "pipeline-input")
    base = words(rnd, 100)
    # "grobble" is a made-up insult.  Two texts share the id 900, and one of them is a near copy of 901.
    rows = [(i, words(rnd, 30) + (" you grobble " if i % 3 == 0 else " ") + words(rnd, 30)) for i in range(600)]
    rows += [(900, base + " end"), (900, words(rnd, 50)), (901, base), (901, base), (None, words(rnd, 50)), (None, words(rnd, 50)), (902, None), (903, "")]
    docs = spark.createDataFrame([(i, t, rnd.choice("ab"), "en", *["x"] * len(EXTRA)) for i, t in rows],
                                 "doc_id long, text string, source string, lang string, " + ", ".join(f"{c} string" for c in EXTRA))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_every_different_text(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for (name, stage), left in zip(corpus_pipeline.STAGES, [408, 406, 405, None]):
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns, name
        if left:
            assert docs.count() == left, name
            ids = Counter(r.doc_id for r in docs.select("doc_id").collect())
            assert ids[None] == 2 and ids[900] + ids[901] == {408: 4, 406: 3, 405: 2}[left], name
            assert not any(i is not None and i < 600 and i % 3 == 0 for i in ids)


def test_whole_run_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()
    assert 300 < packed.select("doc_id").distinct().count() <= 405
