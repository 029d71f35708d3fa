"""Tests for merging feeds into the stored catalogue."""

from pyspark.sql.functions import col

from reelsift.plans.refresh import StoredCatalogue, merge_feed_into_catalogue
from reelsift.plans.refresh_sql import IS_VALID, MERGED_CATALOGUE
from reelsift.sources.tables import read_table
from tests.helpers import assert_same_rows, run_sql


def test_merge_is_idempotent_and_rerun_writes_no_files(spark, odd_dir, tmp_path):
    merge_feed_into_catalogue(spark, odd_dir, str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    rerun_df = merge_feed_into_catalogue(spark, odd_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before
    assert_same_rows(rerun_df, run_sql(MERGED_CATALOGUE, odd_dir))


def test_overlapping_out_of_order_feeds_produce_same_catalogue(
    spark, odd_dir, tmp_path
):
    catalogue = StoredCatalogue(spark, str(tmp_path))
    catalogue.create_from(read_table(spark, odd_dir, "films"))
    feed_df = read_table(spark, odd_dir, "film_feed")
    for buckets in ([0, 1], [1, 2], [3]):
        catalogue.merge(feed_df.filter((col("revision_id") % 4).isin(buckets)))
    assert_same_rows(catalogue.read(), run_sql(MERGED_CATALOGUE, odd_dir))
    invalid_rows = run_sql(
        f"SELECT DISTINCT * FROM film_feed WHERE NOT ({IS_VALID})", odd_dir
    )
    assert_same_rows(catalogue.quarantine.read(), invalid_rows)
