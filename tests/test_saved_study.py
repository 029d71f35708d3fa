"""Tests for saved-study scoring and segment validation against reference implementations."""

import shutil

import numpy as np
import pandas as pd
import pytest

from reelsift.plans import yardstick
from reelsift.plans.catalogue import QUARTILE_LABELS, Catalogue
from reelsift.plans.preparation_sql import PREPARED_FILMS
from reelsift.plans.saved_study import SavedStudy, apply_saved_study
from reelsift.plans.segment_validation import validate_segments
from reelsift.runtime import create_local_table
from tests.helpers import (
    assert_same_rows,
    run_sql,
)


def test_saved_study_reproduces_scores_without_source_catalogue(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(yardstick, "PAGE_VALUES", 4)
    shutil.copytree(odd_dir, tmp_path / "in")
    with pytest.raises(FileNotFoundError):
        SavedStudy(spark, str(tmp_path / "study"))
    SavedStudy.fit(Catalogue.load(spark, str(tmp_path / "in")), str(tmp_path / "study"))
    (tmp_path / "in/films.parquet").write_bytes(b"")

    study = SavedStudy(spark, str(tmp_path / "study"))
    scored_df = study.place(Catalogue.load(spark, odd_dir).clean, "film_id")
    columns = ["film_id", "love_score", "cult_factor", *QUARTILE_LABELS]
    actual = scored_df.select(*columns, scored_df.known_tags.alias("tags"))
    assert_same_rows(actual, run_sql(PREPARED_FILMS, odd_dir).select(actual.columns))

    schema = (
        "release_year int, runtime_minutes double, genres string, average_rating double"
    )
    rows = [(2030, 1.0, "Unheard of, Drama", 99.0, 1), (2030, 999.0, "", 0.0, 10**12)]
    outliers_df = study.place(
        create_local_table(spark, rows, f"{schema}, num_votes bigint"), "genres"
    )
    high, low = outliers_df.orderBy("runtime_minutes").collect()
    assert (high.rating_pct, high.rating_cat, high.runtime_cat) == (1, "Top", "Short")
    assert (high.known_tags, low.known_tags) == (["Drama"], [])
    assert (
        low.rating_pct == 0.5 / actual.count() and low.point[0] < 0 and low.point[1] > 1
    )
