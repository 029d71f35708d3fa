"""Tests for checkpoint directory resolution, physical query plans and batch size limits."""

from types import SimpleNamespace

import pytest

from reelsift.plans import inspection
from reelsift.plans.catalogue import Catalogue
from reelsift.plans.refresh import get_latest_revisions
from reelsift.runtime import (
    BATCH_BYTES,
    BATCH_SETTING,
    CHECKPOINT_SETTING,
    get_shared_dir,
    small_batches,
)
from reelsift.sources.tables import read_table


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///work"}))
        == "hdfs:///work"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_fake_cluster_session({}))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(Catalogue.load(spark, data_dir).scored().select("love_score"))
    assert "PushedFilters: [IsNotNull(genres), IsNotNull(runtime_minutes)]" in plan
    assert "title" not in plan and "Window" not in plan and "SortMergeJoin" not in plan


def test_cleaning_audit_partially_aggregates_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(inspection.cleaning_audit(spark, data_dir))
    assert plan.count(") Exchange") == 1 and "partial_count" in plan


def test_revisions_are_partially_deduplicated_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(get_latest_revisions(read_table(spark, data_dir, "film_feed")))
    assert "row_number(), 1, Partial" in plan


def test_small_batches_is_reentrant_and_respects_lower_session_limit(spark):
    session = spark.newSession()
    with small_batches(session):
        with small_batches(session):
            pass
        assert session.conf.get(BATCH_SETTING, None) is not None
    assert session.conf.get(BATCH_SETTING, None) is None
    session.conf.set(BATCH_SETTING, "1000")
    with small_batches(session):
        assert session.conf.get(BATCH_SETTING) == "1000"
    assert session.conf.get(BATCH_SETTING) == "1000"


@pytest.mark.parametrize(
    ("own", "applied"),
    [
        ("64MB", BATCH_BYTES),
        ("1g", BATCH_BYTES),
        ("3000000", BATCH_BYTES),
        ("512k", "512k"),
    ],
)
def test_small_batches_applies_lower_limit_and_restores_session_conf(
    spark, own, applied
):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, own)
    with small_batches(session):
        with small_batches(session):
            pass
        assert session.conf.get(BATCH_SETTING) == str(applied)
    assert session.conf.get(BATCH_SETTING) == own
