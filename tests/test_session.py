from types import SimpleNamespace

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from comeback.session import (
    run_concurrently,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    resolve_output_dir,
    get_scratch_dir,
)


def make_stub_session(
    master: str, checkpoint_dir: str | None = None
) -> SimpleNamespace:
    """Stub the session attributes used by ``get_scratch_dir``, for masters that tests cannot start."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///scratch/")
    assert get_scratch_dir(session) == "hdfs:///scratch"
    assert resolve_output_dir(session, None, "job").startswith("hdfs:///scratch/job-")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///scratch/"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_stub_session(master))


def test_local_mode_reuses_one_temp_dir():
    session = make_stub_session("local[4]")
    assert get_scratch_dir(session).startswith("file:")
    assert get_scratch_dir(session) == get_scratch_dir(session)


def test_materialize_uses_reliable_checkpoint(spark):
    df = materialize(spark.range(10))
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_metrics_are_collected_during_materialization(spark, n_rows):
    df = spark.range(2000).distinct().join(spark.range(n_rows), "id").orderBy("id")
    materialized_df, row_count, id_sum = materialize_with_metrics(
        df, count("*"), F.sum("id")
    )
    assert (materialized_df.count(), row_count, id_sum or 0) == (
        n_rows,
        n_rows,
        sum(range(n_rows)),
    )
    assert materialize_with_count(spark.range(5).limit(0)).size == 0


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_model_with_training_summary_is_serializable_after_collecting_metrics(spark):
    examples = spark.range(4).select(
        array_to_vector(array("id")).alias("features"), (col("id") % 2).alias("label")
    )
    examples, row_count = materialize_with_count(examples)
    assert (
        len(
            RandomForestClassifier(numTrees=1)
            .fit(examples)
            .transform(examples)
            .collect()
        )
        == row_count
    )
