from shelfrank.plans import project


def test_new_model_is_published_tested_and_searched(spark, small_dir):
    rows = project.train_evaluate_and_search(spark, small_dir).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.n_scored > 0 and row.n_users > 0 and row.rmse > 0
    assert 0 < row.map <= 1 and row.ann_recall >= 0.8
    assert row.ann_precision_at_500 <= row.precision_at_500 + 1e-9
