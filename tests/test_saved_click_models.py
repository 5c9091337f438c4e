"""Tests that saving a click model preserves existing files and loading returns the latest complete version."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher

from viewtrail.training.clicks import load_click_model, save_click_model


def make_hashing_model(num_features):
    return PipelineModel(
        [
            FeatureHasher(
                inputCols=["token"], outputCol="features", numFeatures=num_features
            )
        ]
    )


def test_save_preserves_existing_files_and_load_returns_latest_model(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for num_features in (8, 16):
        save_click_model(spark, make_hashing_model(num_features), str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "model-000001",
        "model-000002",
        "notes.txt",
    ]
    assert load_click_model(spark, str(tmp_path)).stages[0].getNumFeatures() == 16


def test_load_skips_incomplete_saves(spark, tmp_path):
    make_hashing_model(4).save(f"{tmp_path}/model-000001")
    with pytest.raises(FileNotFoundError):
        load_click_model(spark, str(tmp_path))
    save_click_model(spark, make_hashing_model(8), str(tmp_path))
    make_hashing_model(16).save(f"{tmp_path}/model-000003")
    assert load_click_model(spark, str(tmp_path)).stages[0].getNumFeatures() == 8
