"""Tests for resuming an interrupted pipeline from checkpoints, using stub stages."""

import pytest

import corpus_pipeline
from platewise.llm.stage_results import StageCheckpoints
from platewise.sources.files import Folder
from platewise.sources.scratch import materialize, get_scratch_root
from tests.llm.support import create_documents_df
from tests.support import assert_same_rows, stop_at


def test_rerun_computes_only_unfinished_stages(spark, tmp_path, monkeypatch):
    create_documents_df(spark, ["a", "b", None, "d"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    calls = []

    def make_filter_stage(doc_id: int):
        def stage(spark, docs, data_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                raise InterruptedError
            return materialize(docs).where(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(0), make_filter_stage(1)]
    )
    scratch_root = Folder(spark, get_scratch_root(spark))
    initial_entries = set(scratch_root.entries("."))
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    for _ in range(2):
        result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
        assert_same_rows(result.select("doc_id", "text"), [(2, None), (3, "d")])
    assert calls == [0, 1, 1]
    assert set(scratch_root.entries(".")) == initial_entries


def test_ignores_uncommitted_output_from_interrupted_attempt(spark, tmp_path):
    checkpoints = StageCheckpoints(spark, str(tmp_path), "corpus")
    with stop_at(Folder, "create_text"):
        checkpoints.result("stage", lambda: spark.range(5))
    assert_same_rows(checkpoints.result("stage", lambda: spark.range(1)), [(0,)])


def test_checkpoint_directory_rejects_different_input(spark, tmp_path):
    StageCheckpoints(spark, str(tmp_path), "corpus")
    with pytest.raises(ValueError, match="not of another corpus"):
        StageCheckpoints(spark, str(tmp_path), "another corpus")
