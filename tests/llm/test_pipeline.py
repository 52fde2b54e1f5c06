"""The corpus pipeline: stages in order, clean documents kept, and a run that goes on where it broke off."""

from __future__ import annotations

import os
import uuid

import pytest

import corpus_pipeline


def test_a_broken_run_goes_on_behind_its_last_stage(spark, scratch, small, monkeypatch):
    folder, called = f"{scratch}/stages-{uuid.uuid4().hex[:8]}", []

    def watched(name, stage):
        def run(*arguments):
            called.append(name)
            if called.count(name) == 1 and name == "source mix":
                raise OSError("made-up failure")
            return stage(*arguments)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, watched(n, s)) for n, s in corpus_pipeline.STAGES])
    with pytest.raises(OSError, match="made-up"):
        corpus_pipeline.run(spark, small, folder)
    os.makedirs(f"{folder}/4-0/_temporary")  # what a stage leaves that breaks off while writing
    packed = corpus_pipeline.run(spark, small, folder)
    assert called == ["quality classifier", "near-duplicates", "repeated passages", "source mix", "source mix", "packing"]
    documents = spark.read.parquet(f"{small}/documents.parquet")
    kept = [spark.read.parquet(f"{folder}/{k}-{k == 4:d}") for k in (1, 2, 3, 4)]
    assert all(k.columns == documents.columns for k in kept)
    assert documents.count() >= kept[0].count() >= kept[1].count() == kept[2].count() > 0
    assert packed.select("doc_id").distinct().count() == kept[3].select("doc_id").distinct().count()
