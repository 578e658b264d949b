"""What the tasks of the toxicity model hold.  The texts are made up for the tests."""

import pyarrow as pa

from tablebridge.llm import toxicity


def test_the_training_task_gets_features_instead_of_texts(spark, monkeypatch):
    kept, store = [], toxicity.stored
    monkeypatch.setattr(toxicity, "stored", lambda df, label: kept.append(store(df, label)) or kept[-1])
    rows = [("you awful fool", 1), ("a quiet morning", 0), (None, 0), ("", 1)] * 40
    numbers, weights, bias = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"), l1=0.5)
    assert kept[0].columns == ["features", "toxic"] and kept[0].count() == len(rows)
    by_number = dict(zip(numbers.tolist(), weights.tolist()))
    margins = [sum(by_number.get(i, 0) for i in toxicity.features(t).tolist()) for t in ("awful fool", "quiet morning")]
    assert margins[0] > 0 > margins[1]


def test_a_task_holds_few_texts_and_forgets_their_words():
    batch = pa.RecordBatch.from_pydict({"text": [f"word{i} again" for i in range(2500)], "toxic": [0.0] * 2500})
    sizes = [b.num_rows for b in toxicity._feature_rows(iter([batch]))]
    assert sizes == [1000, 1000, 500] and not toxicity._HASHES
