"""Test layout recovery by injecting drift into valid workbooks with known layouts."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from clientela.models.layout_recovery import recover_layouts
from clientela.queries import sql, workbooks
from tests.support import LAYOUTS_BY_KIND, connect_duckdb, make_table_df

LAYOUT_DRIFTS = ["renamed sheet", "title rows", "shifted", "reworded", "no header"]


@pytest.fixture(scope="module")
def accuracy(spark, data_dirs):
    """Return the fraction of fields with the correct sheet, header row and column, by drift type."""
    valid_workbooks = connect_duckdb(data_dirs["medium"]).sql(
        sql.with_shared_ctes("""SELECT path, kind, sheet_index, row_index, cells
            FROM checked_sheets NATURAL JOIN chosen_sheets NATURAL JOIN filled_rows
            WHERE fault = 'none' AND is_header AND data_rows >= 4""")
    )
    held_out = random.Random(2).sample(
        sorted(valid_workbooks.fetchall(), key=lambda workbook: workbook[:2]), 45
    )
    rows = pq.read_table(f"{data_dirs['medium']}/sheet_rows.parquet").to_pylist()
    ground_truth = {}
    for index, (path, kind, sheet_index, header_row_index, header_cells) in enumerate(
        held_out
    ):
        drift = LAYOUT_DRIFTS[index % len(LAYOUT_DRIFTS)]
        workbook_rows = [
            row for row in rows if (row["path"], row["kind"]) == (path, kind)
        ]
        for row in workbook_rows:
            row["sheet"] = f"Export {row['sheet_index']}"
        sheet_rows = [row for row in workbook_rows if row["sheet_index"] == sheet_index]
        header_row = next(
            row for row in sheet_rows if row["row_index"] == header_row_index
        )
        shift = 2 if drift == "shifted" else 0
        for row in sheet_rows:
            row["cells"] = (
                [{"text": "MI"}] * shift + row["cells"] if row["cells"] else None
            )
            row["row_index"] += 3 * (drift == "title rows")
        if drift == "title rows":
            rows.append(
                {
                    **header_row,
                    "row_id": -index,
                    "row_index": 0,
                    "cells": [{"text": "CLIENTE"}],
                }
            )
        if drift == "reworded":
            header_row["cells"] = [
                (
                    {"text": f"{cell['text'].title()}." if i % 2 else cell["text"]}
                    if cell
                    else cell
                )
                for i, cell in enumerate(header_row["cells"])
            ]
        if drift == "no header":
            header_row["cells"] = None
        header_names = [cell and cell["text"] for cell in header_cells]
        for field in LAYOUTS_BY_KIND[kind].fields:
            position = (
                header_names.index(field.header)
                if field.position is None
                else field.position
            )
            location = (
                sheet_index,
                header_row["row_index"] if header_row["cells"] else None,
                position + shift,
            )
            ground_truth[path, kind, field.name] = drift, location

    matches_by_drift = defaultdict(list)
    for row in recover_layouts(make_table_df(spark, "sheet_rows", rows)).collect():
        if expected := ground_truth.pop((row.path, row.kind, row.field), None):
            matches_by_drift[expected[0]].append(
                (row.sheet_index, row.header_row, row.position) == expected[1]
            )
    assert not ground_truth, "every field of every rejected workbook gets a row"
    return {
        drift: sum(matches) / len(matches)
        for drift, matches in matches_by_drift.items()
    }


@pytest.mark.parametrize("drift", LAYOUT_DRIFTS)
def test_held_out_accuracy(accuracy, drift):
    assert accuracy[drift] >= (0.9 if drift == "no header" else 0.98)


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_each_column_maps_to_at_most_one_field(spark, data_dirs, data):
    mappings = workbooks.recover_drifted_layouts(spark, data_dirs[data]).collect()
    columns = [
        (row.path, row.kind, row.position)
        for row in mappings
        if row.position is not None
    ]
    assert len(columns) == len(set(columns))
    assert bool(columns) == (data == "awkward")
