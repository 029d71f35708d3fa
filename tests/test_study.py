"""Tests for the four study stages, their outputs and restart behaviour."""

import json

import numpy as np
import pandas as pd
import pytest

from reelsift import cli
from reelsift.plans import association_sql
from reelsift.plans.association import (
    film_baskets,
    max_genre_lift,
    mine_audience_rules,
    single_genre_lift,
)
from reelsift.plans.inspection import PREVIEW_GENRES
from reelsift.plans.settings import RuleSettings, apply_overrides
from tests.helpers import (
    assert_report_matches,
    film,
    read_csv_report,
    read_csv_table,
    run_sql,
    write_tables,
)


def test_rule_mining_stage_reports_match_reference_sql(spark, data_dir, tmp_path):
    mine_audience_rules(spark, data_dir, str(tmp_path))
    for report, reference_sql, sort_columns in (
        ("audience_rules", association_sql.AUDIENCE_RULES, ["place"]),
        (
            "top_rules",
            association_sql.TOP_RULES_PER_SEGMENT,
            ["segment_place", "place"],
        ),
        ("exploratory_rules", association_sql.EXPLORATORY_RULES, ["place"]),
        ("summary", association_sql.RULE_SUMMARY, ["itemsets"]),
    ):
        assert_report_matches(
            tmp_path / report, run_sql(reference_sql, data_dir), sort_columns
        )
    matrix = {
        row["tag"]: row for row in read_csv_report(tmp_path / "single_genre_lift")
    }
    for cell in run_sql(association_sql.SINGLE_GENRE_LIFT, data_dir).to_pylist():
        assert float(matrix[cell["tag"]][cell["segment_name"]]) == pytest.approx(
            cell["lift"]
        )


def test_cells_without_rule_have_null_lift_when_fill_is_none(spark, data_dir):
    cells = single_genre_lift(spark, data_dir, fill=None).toPandas()
    assert cells.lift.isna().any() and (cells.lift.notna() == cells.has_rule).all()


def test_relaxed_audience_thresholds_are_not_limited_by_other_thresholds(
    spark, odd_dir, tmp_path
):
    overrides = {
        "audience": {"support": 0.01, "confidence": 0, "lift": 0},
        "rules_per_segment": 1,
    }
    settings = apply_overrides(
        RuleSettings(max_items=2, exploratory_rules=2), overrides
    )
    rules = mine_audience_rules(spark, odd_dir, str(tmp_path), settings).toPandas()
    assert rules.lift.min() < 1 and 0.01 <= rules.support.min() < 0.05
    assert not rules.antecedents.str.contains(", ").any()
    assert len(read_csv_report(tmp_path / "top_rules")) == rules.consequent.nunique()
    assert len(read_csv_report(tmp_path / "exploratory_rules")) == 2
    with pytest.raises(ValueError, match="Unknown settings"):
        apply_overrides(settings, {"audience": {"lifts": 2}})


def test_rule_tables_are_written_even_without_rules(spark, tmp_path):
    labels = [{"film_id": f"fm{i}", "segment_id": 0} for i in range(20)]
    input_dir = write_tables(
        tmp_path / "in", films=list(map(film, range(20))), film_labels=labels
    )
    assert mine_audience_rules(spark, input_dir, str(tmp_path)).isEmpty()
    (path,) = (tmp_path / "audience_rules").glob("*.csv")
    assert (
        path.read_text()
        == "antecedents,consequent,films,support,confidence,lift,place\n"
    )
    assert read_csv_report(tmp_path / "summary")[0]["audience_rules"] == "0"


def test_wide_baskets_have_one_column_per_item(spark, data_dir, tmp_path):
    baskets = dict(film_baskets(spark, data_dir, str(tmp_path)).collect())
    wide_pdf = pd.read_parquet(tmp_path / "baskets_wide").set_index("film_id")
    assert {
        film_id: list(flags.index[flags]) for film_id, flags in wide_pdf.iterrows()
    } == baskets


def test_wide_lift_matrix_is_in_display_order(spark, odd_dir, tmp_path):
    cells = max_genre_lift(spark, odd_dir, str(tmp_path)).collect()
    matrix = read_csv_report(tmp_path / "max_genre_lift")
    assert list(matrix[0]) == ["tag_place", "tag", "Twin", "Back, Shelf", "Cluster 2"]
    for cell in cells:
        assert matrix[cell.tag_place - 1][cell.segment_name] == str(cell.max_lift or "")
    mentions = read_csv_report(tmp_path / "genre_mentions")
    assert len(mentions) == sum(cell.rule_count for cell in cells)


def test_cli_runs_study_on_csv_catalogue(spark, tmp_path):
    films = pd.DataFrame(map(film, range(50)))
    films.loc[0, "genres"] = None
    films.rename(columns={"release_year": "year"}).to_csv(
        tmp_path / "films.csv", index=False
    )
    args = [str(tmp_path / "films.csv"), str(tmp_path / "out"), "--segments", "3"]
    settings = {"segment": {"names": {2: "Hits"}}, "csv_tables": True}
    (tmp_path / "s.json").write_text(json.dumps(settings))
    args += ["--settings", str(tmp_path / "s.json"), "--stages", "prepare", "segment"]
    cli.main(["study", *args, "--column", "release_year=year"])

    for table in (
        "prepare/clean",
        "prepare/encoded",
        "prepare/normalized",
        "segment/films",
    ):
        csv_pdf = read_csv_table(tmp_path / f"out/{table}.csv").set_index("film_id")
        parquet_pdf = pd.read_parquet(tmp_path / "out" / table).set_index("film_id")
        assert (
            csv_pdf.love_score.map(float).to_dict() == parquet_pdf.love_score.to_dict()
        )
    assert set(csv_pdf.segment_name) == {"Cluster 0", "Cluster 1", "Hits"}

    summary = read_csv_report(tmp_path / "out/prepare/summary")
    assert summary == [
        {"raw_films": "50", "clean_films": "49", "tag_count": "1", "tags": "Drama"}
    ]
    normalized = pd.read_parquet(tmp_path / "out/prepare/normalized").set_index(
        "film_id"
    )
    assert (normalized.genre_Drama == 0).all()
    assert (normalized.drop(columns="genre_Drama").agg(["min", "max"]).T == [0, 1]).all(
        axis=None
    )


def test_cli_runs_single_job(spark, odd_dir, tmp_path):
    cli.main(["job", "inspect_catalogue", odd_dir, str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "result")) == 9
    preview = read_csv_report(tmp_path / "preview")
    assert [row["film_id"] for row in preview] == ["fm0", "fm1", "fm10"]
    expected = run_sql(
        f"SELECT film_id, genres FROM films ORDER BY 1 LIMIT {PREVIEW_GENRES}", odd_dir
    )
    assert_report_matches(tmp_path / "genre_preview", expected, ["film_id"])
