"""Quality scores on held-out documents and on odd rows."""

from __future__ import annotations

import numpy as np

from parcelkit.llm.quality import STATISTICS, document_quality, grow_forest, score_quality, statistics, train_forest


def test_quality_of_held_out_documents(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    found = document_quality(spark, small_dir)
    assert found.where("score is null or score < 0 or score > 1").count() == 0
    assert found.count() == 1000
    rows = found.join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r for r in rows if r.quality == label] for label in (1, 0))
    assert sum(r.predicted for r in good) > 0.95 * len(good)
    assert sum(r.predicted for r in bad) < 0.3 * len(bad)


def test_trees_follow_the_labels_whatever_the_order():
    random = np.random.default_rng(5)
    rows = random.uniform(0, 1, (3000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    order = random.permutation(3000)
    one, other = grow_forest(rows[:2000], labels[:2000]), grow_forest(rows[order[order < 2000]], labels[order[order < 2000]])
    assert np.array_equal(one.scores(rows), other.scores(rows))
    assert np.mean((one.scores(rows[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_traversal_agrees_with_walking_each_tree():
    random = np.random.default_rng(6)
    rows = random.normal(size=(300, 4))
    forest = grow_forest(rows, (rows[:, 1] > 0).astype(float), trees=7, depth=3)
    for row, score in zip(rows, forest.scores(rows)):
        total = forest.start
        for features, thresholds, leaves in zip(forest.features, forest.thresholds, forest.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + 1 + int(row[features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_statistics_of_a_text():
    found = dict(zip(STATISTICS, statistics("Aa aa aa\nB7. #\nAa aa aa")))
    assert found["words"] == np.log1p(8) and found["lines"] == np.log1p(3)
    assert found["distinct words"] == 4 / 8 and found["most frequent word"] == 4 / 8
    assert found["words repeated at once"] == 2 / 8 and found["distinct lines"] == 2 / 3
    assert found["words ending in a sign"] == 2 / 8 and found["words without a letter"] == 1 / 8
    assert statistics("") == [0.0] * len(STATISTICS)


def test_quality_of_odd_rows(spark):
    odd = [(1, None), (2, ""), (3, "plain words. " * 9000), (None, "a text"), (3, "a text"), (4, "### \x00")]
    docs = spark.createDataFrame([(*row, 0.5) for row in odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (None, 1), (4, None), (3, 0)], "doc_id long, quality int")
    for forest in (train_forest(docs, labels), train_forest(docs, labels.limit(0))):
        found = score_quality(docs, forest).collect()
        assert len(found) == len(odd) and all(0 <= r.score <= 1 for r in found)
        assert score_quality(docs.limit(0), forest).count() == 0
