from threading import Event

import pytest

from cardlens.operators.sequence import BLOCK, block_frame
from cardlens.plans import experiments, pipeline_jobs
from cardlens.plans.layers import DataLayers
from cardlens.plans.training_data import TrainingData
from cardlens.sources.feed import read_table


def test_a_small_layer_has_work_for_many_tasks(spark):
    rows = spark.range(200_000).withColumnRenamed("id", "position")
    assert block_frame(rows, "position", 49).select(BLOCK).distinct().count() >= 12


def test_layers_are_built_before_models_share_them(spark, data_root, monkeypatch):
    found = []

    def look(data, registry, pool):
        found.append("placed_features" in vars(data.layers))
        raise LookupError

    monkeypatch.setattr(experiments, "_classification", look)
    monkeypatch.setattr(experiments, "_regression", look)
    path = f"{data_root}/sf0.001"
    with pytest.raises(LookupError):
        experiments.train_models(spark, path, TrainingData(DataLayers(read_table(spark, path, "card_transactions"))))
    assert found == [True, True]


def test_clustering_runs_beside_the_experiments(spark, monkeypatch):
    begun, clustered = Event(), []

    def cluster(session, folder):
        begun.set()

    def experiments_run(session, folder):
        clustered.append(begun.wait(20))
        raise LookupError

    monkeypatch.setattr(pipeline_jobs, "data_layers_build", lambda session, folder: None)
    monkeypatch.setattr(pipeline_jobs, "cluster_assignments", cluster)
    monkeypatch.setattr(pipeline_jobs, "experiments_for_folder", experiments_run)
    with pytest.raises(LookupError):
        pipeline_jobs.model_training_run(spark, "unread")
    assert clustered == [True]
