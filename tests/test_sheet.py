"""Tests for loading the entity sheet from CSV and merging edits into it."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaydesk import schemas
from quaydesk.operators.reading import compose_replies
from quaydesk.operators.sheet import Sheet
from quaydesk.plans.sheet import merge_sheet_edits, load_stored_sheet
from quaydesk.queries import sheet_sql
from quaydesk.session import new_shared_path
from quaydesk.sources.csv_files import read_entities, write_csv
from quaydesk.sources.files import Folder
from quaydesk.sources.inputs import read_input
from tests.building import create_df
from tests.comparing import assert_results_equal, sorted_rows, run_sql


def test_read_entities_numbers_rows_in_file_order_and_preserves_extra_columns(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('ID,Est. arrival\n007,"Mon,\nor Tue"\nb1,\n')
    (tmp_path / "b.csv").write_text("ID,Est. arrival\n" + "B1,Friday\n" * 50)
    entities_df = read_entities(spark, str(tmp_path))
    assert entities_df.columns == ["row_pos", "id", "Est. arrival"]
    assert sorted_rows(entities_df)[:3] == [
        (1, "007", "Mon,\nor Tue"),
        (2, "b1", ""),
        (3, "B1", "Friday"),
    ]
    replies = dict(
        sorted_rows(compose_replies(Sheet(entities_df).winners()), "row_pos", "reply")
    )
    assert replies.keys() == {1, 2}
    assert "ID: 007\nEst. arrival: Mon,\nor Tue" in replies[1]


@settings(max_examples=5, deadline=None, database=None)
@example(cells=['a\x00"b', 'a"\x00'])
@given(
    cells=st.lists(
        st.text('a\x00"\\,\n\r #\ufeff货', max_size=6), min_size=100, max_size=200
    )
)
def test_csv_round_trip_preserves_cell_values(spark, cells):
    rows = [(row_pos, cell, cell[::-1], cell) for row_pos, cell in enumerate(cells)]
    export_path = new_shared_path(spark, "sheet")
    write_csv(create_df(spark, schemas.SHEET, rows), export_path)
    assert sorted_rows(read_entities(spark, export_path)) == rows


def test_read_entities_raises_on_missing_id_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,status\nA,B\n")
    with pytest.raises(ValueError, match="no ID column"):
        read_entities(spark, str(tmp_path))


def test_merge_handles_out_of_order_and_duplicate_edits(spark, warehouse, awkward_dir):
    entities_df = read_input(spark, awkward_dir, "entities")
    edits_df = read_input(spark, awkward_dir, "sheet_edits")
    is_recent = F.col("edited_at") >= "2024-03-30"
    for batch_filter in (is_recent, ~is_recent, ~is_recent):
        merged_df = merge_sheet_edits(
            warehouse, entities_df, edits_df.filter(batch_filter)
        )
    assert_results_equal(merged_df, run_sql(sheet_sql.APPLY_SHEET_EDITS, awkward_dir))


def test_interrupted_merge_preserves_previous_sheet(
    spark, warehouse, awkward_dir, stop_at
):
    entities_df = read_input(spark, awkward_dir, "entities")
    edits_df = read_input(spark, awkward_dir, "sheet_edits")
    merge_sheet_edits(warehouse, entities_df, edits_df.filter("false"))
    with stop_at(Folder, "write"):
        merge_sheet_edits(warehouse, entities_df, edits_df)
    assert_results_equal(load_stored_sheet(warehouse).entities, entities_df)
