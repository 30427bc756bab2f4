"""Tests for pipeline model persistence, which saves and loads stages concurrently."""

from threading import Barrier

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Binarizer

from comeback.ml.scaling import RangeScaler
from comeback.ml.stage import load_model, save_model

RANGES = [[["a", 0.0, 2.0]], [["b", 1.0, 5.0]], [["a", 0.0, 0.5]]]


def make_scaler_pipeline() -> PipelineModel:
    return PipelineModel([RangeScaler(ranges=ranges) for ranges in RANGES])


def test_stages_are_saved_and_loaded_concurrently(spark, tmp_path, monkeypatch):
    barrier = Barrier(len(RANGES), timeout=60)
    for method_name in ("save_data", "load_data"):
        monkeypatch.setattr(RangeScaler, method_name, lambda *_: barrier.wait())
    save_model(spark, make_scaler_pipeline(), str(tmp_path))
    assert [
        stage["ranges"] for stage in load_model(spark, str(tmp_path)).stages
    ] == RANGES


def test_saved_model_loads_as_pipeline_model_and_is_not_overwritten(spark, tmp_path):
    save_model(spark, make_scaler_pipeline(), str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_model(spark, make_scaler_pipeline(), str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before
    assert [
        stage["ranges"] for stage in PipelineModel.load(str(tmp_path)).stages
    ] == RANGES


def test_load_model_supports_mllib_stages(spark, tmp_path):
    PipelineModel([Binarizer(threshold=0.25, inputCol="a")]).save(
        str(tmp_path / "model")
    )
    assert load_model(spark, str(tmp_path / "model")).stages[0].getThreshold() == 0.25
