"""Base class for fitted pipeline stages, and helpers for saving and loading pipeline models."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import SparkSession

from comeback.session import map_concurrently


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value is saved as JSON."""
    return Param(Params._dummy(), name, doc)


class Stage(Transformer, MLReadable, MLWritable):
    """A transformer that can be saved and loaded on its own or as part of a ``PipelineModel``.

    Small values are stored as params and read as ``stage["name"]``. A stage that also holds a DataFrame
    or MLlib models persists them in its directory through :meth:`save_data` and :meth:`load_data`.
    """

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def __getitem__(self, name: str):
        return self.getOrDefault(name)

    def save_data(self, spark: SparkSession, path: str) -> None:
        """Save any state that is too large for a param."""

    def load_data(self, spark: SparkSession, path: str) -> None:
        """Load the state written by :meth:`save_data`."""

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_data(self.sparkSession, path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        stage.load_data(self.sparkSession, path)
        return stage


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model like ``model.save``, but write the stages concurrently, since each runs a few small jobs."""
    uids = [stage.uid for stage in model.stages]
    # Write the metadata first to fail fast if a model already exists at this path.
    DefaultParamsWriter.saveMetadata(
        model, path, spark, paramMap={"stageUids": uids, "language": "Python"}
    )
    stages_by_path = dict(zip(_get_stage_paths(uids, path), model.stages, strict=True))
    map_concurrently(
        spark,
        lambda stage_path: stages_by_path[stage_path].save(stage_path),
        stages_by_path,
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model with the same stages as ``PipelineModel.load``, but read them concurrently."""
    param_map = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]
    if param_map.get("language") != "Python":
        return PipelineModel.load(path)
    stage_paths = _get_stage_paths(param_map["stageUids"], path)
    return PipelineModel(
        map_concurrently(
            spark,
            lambda p: DefaultParamsReader.loadParamsInstance(p, spark),
            stage_paths,
        )
    )


def _get_stage_paths(uids: list[str], path: str) -> list[str]:
    return [
        PipelineSharedReadWrite.getStagePath(uid, i, len(uids), f"{path}/stages")
        for i, uid in enumerate(uids)
    ]
