"""Select the target sheet of each decoded workbook, validate its header and map cells to fields.

The input has one row per sheet row, with ``kind``, ``sheet``, ``sheet_index``, ``row_index``,
``row_id``, ``cells`` and optionally the decoder's ``error``. The ``book_keys`` columns identify a
workbook. Workbooks whose kind has no layout are ignored. Sheet selection and validation also accept
per-sheet summaries pre-aggregated by the decoder, which are detected by their ``data_rows`` column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions.cells import CELL_FIELDS, is_filled, key_text, label_text, trim
from clientela.layouts import LAYOUTS, Layout
from clientela.plans.joins import lookup_join

BOOK = ("path", "kind")
NO_FAULT = "none"


def layout_value_by_kind(
    layouts: Sequence[Layout], getter: Callable[[Layout], Column | str | bool]
) -> Column:
    """Return ``getter(layout)`` for the layout that matches each row's ``kind``."""
    return F.coalesce(
        *(F.when(F.col("kind") == layout.kind, getter(layout)) for layout in layouts)
    )


def has_content() -> Column:
    """Return whether a sheet row has a non-blank cell."""
    return F.exists("cells", is_filled)


def place() -> Column:
    """Return a row's position in its sheet as a struct comparable with ``header_at``."""
    return F.struct("row_index", "row_id")


def heading(cell: Column) -> Column:
    """Normalize a header cell for validation by trimming and uppercasing it."""
    return F.upper(label_text(cell))


def choose_sheets(
    sheet_rows: DataFrame,
    book_keys: Sequence[str] = BOOK,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return one row per workbook describing the sheet that matches its layout.

    Selects the leftmost sheet whose name matches exactly (``matched`` is ``exact``), falling back
    to the leftmost match after trimming and uppercasing (``loose``); otherwise ``matched`` is
    ``none``. ``header`` is the first non-blank row, ``data_rows`` counts the non-blank rows after
    it, and ``tabs`` lists all sheet names.
    """
    sheets = _summarize_sheets(
        sheet_rows.filter(F.col("kind").isin([layout.kind for layout in layouts])),
        book_keys,
    )
    sheet = F.col("sheet")
    expected = layout_value_by_kind(layouts, lambda layout: layout.sheet)
    match_type = F.when(sheet == expected, "exact").when(
        F.upper(trim(sheet)) == expected, "loose"
    )
    preference = F.struct(F.col("matched") != "exact", "sheet_index", "sheet")
    is_readable = F.max("error").isNull()
    sheet_cols = ["matched", "sheet", "sheet_index", "header_at", "header", "data_rows"]
    return (
        sheets.withColumn("matched", match_type)
        .withColumn("preference", F.when(F.col("matched").isNotNull(), preference))
        .groupBy(*book_keys)
        .agg(
            *(
                F.when(is_readable, F.min_by(name, "preference")).alias(name)
                for name in sheet_cols
            ),
            F.max("error").alias("error"),
            F.sort_array(F.collect_list(F.struct("sheet_index", "sheet")))[
                "sheet"
            ].alias("tabs"),
        )
        .fillna({"matched": "none"})
    )


def _summarize_sheets(rows: DataFrame, book_keys: Sequence[str]) -> DataFrame:
    if "data_rows" in rows.columns:
        has_header = F.col("row_index").isNotNull()
        header = {"header_at": place(), "header": F.col("cells")}
        return rows.withColumns(
            {name: F.when(has_header, value) for name, value in header.items()}
        )
    error = F.col("error") if "error" in rows.columns else F.lit(None).cast("string")
    return (
        rows.withColumn("filled_at", F.when(has_content(), place()))
        .groupBy(*book_keys, "sheet_index", "sheet")
        .agg(
            F.min("filled_at").alias("header_at"),
            F.min_by("cells", "filled_at").alias("header"),
            F.greatest(F.count("filled_at") - 1, F.lit(0)).alias("data_rows"),
            F.max(error).alias("error"),
        )
    )


def inspect_workbooks(
    sheet_rows: DataFrame,
    book_keys: Sequence[str] = BOOK,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return one validation result per workbook.

    Adds ``fault``, ``mismatches`` and ``detail`` to the output of :func:`choose_sheets`. ``fault``
    is the first applicable code among ``unreadable``, ``no_sheet``, ``no_rows``,
    ``missing_columns`` and ``wrong_headers``, otherwise ``none``. A header-only sheet is valid if
    its fields are mapped by position, and fails with ``no_rows`` otherwise.
    """
    header = F.col("header")

    def is_mismatch(check: Column) -> Column:
        is_missing = F.array_position(header["text"], check["expected"]) == 0
        differs = heading(F.get(header, check["position"])) != check["expected"]
        return F.when(check["position"].isNull(), is_missing).otherwise(differs)

    def format_mismatch(check: Column) -> Column:
        return F.coalesce(check["position"].cast("string"), check["expected"])

    by_position = layout_value_by_kind(layouts, lambda layout: layout.by_position)
    fault = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(F.col("sheet").isNull(), "no_sheet")
        .when(header.isNull() | (~by_position & (F.col("data_rows") == 0)), "no_rows")
        .when(F.size("mismatches") == 0, NO_FAULT)
        .when(by_position, "wrong_headers")
        .otherwise("missing_columns")
    )
    detail = F.when(
        F.col("fault").isin("wrong_headers", "missing_columns"),
        F.concat_ws(", ", F.transform("mismatches", format_mismatch)),
    ).otherwise("")
    return (
        choose_sheets(sheet_rows, book_keys, layouts)
        .withColumn(
            "mismatches",
            F.filter(layout_value_by_kind(layouts, _expected_headers), is_mismatch),
        )
        .withColumn("fault", fault)
        .withColumn("detail", detail)
    )


def _expected_headers(layout: Layout) -> Column:
    header_fields = (field for field in layout.fields if field.header)
    return F.array(
        *(
            _expected_header_struct(field.position, field.header)
            for field in header_fields
        )
    )


def _expected_header_struct(position: int | None, expected: str) -> Column:
    return F.struct(
        F.lit(position).cast("int").alias("position"), F.lit(expected).alias("expected")
    )


def find_header_violations(
    validation_results: DataFrame, book_keys: Sequence[str] = BOOK
) -> DataFrame:
    """Return one row per header mismatch, with ``position``, ``expected`` and ``found``.

    A sheet with no rows produces a single row with position -1 and an empty ``expected``.
    """
    fault = F.col("fault")
    violations = F.when(
        fault == "no_rows", F.array(_expected_header_struct(-1, ""))
    ).when(fault.isin("wrong_headers", "missing_columns"), F.col("mismatches"))
    exploded = validation_results.select(
        *book_keys, "fault", "header", F.inline(violations)
    )
    return exploded.withColumn("found", _text_at_position()).drop("header")


def findings(
    validation_results: DataFrame, book_keys: Sequence[str] = BOOK
) -> DataFrame:
    """Return the errors to report to the sender of each invalid workbook.

    Each row has ``position``, ``expected`` and ``found``. For a wrong header, ``found`` is the cell
    at that position; all other errors use position -1. For a missing column, it is a header that
    differs only in case or surrounding whitespace, and for a missing sheet it lists all sheet
    names. An unreadable or empty workbook produces one row with empty strings.
    """
    fault = F.col("fault")
    expected = F.col("expected")
    no_sheet = layout_value_by_kind(
        LAYOUTS, lambda layout: F.array(_expected_header_struct(-1, layout.sheet))
    )
    violations = (
        F.when(fault.isin("wrong_headers", "missing_columns"), F.col("mismatches"))
        .when(fault == "no_sheet", no_sheet)
        .otherwise(F.array(_expected_header_struct(-1, "")))
    )
    loose_matches = F.filter(
        F.col("header")["text"], lambda text: F.upper(trim(text)) == expected
    )
    found = (
        F.when(fault == "wrong_headers", _text_at_position())
        .when(fault == "missing_columns", F.get(loose_matches, 0))
        .when(fault == "no_sheet", F.array_join("tabs", ", "))
    )
    exploded = validation_results.filter(fault != NO_FAULT).select(
        "*", F.inline(violations)
    )
    errors = exploded.select(
        *book_keys, "fault", "position", "expected", found.alias("found")
    )
    return errors.fillna({"position": -1, "found": ""})


def _text_at_position() -> Column:
    cell = F.get("header", F.col("position"))
    return F.coalesce(cell["text"], key_text(cell))


def data_rows(
    sheet_rows: DataFrame,
    validation_results: DataFrame,
    layout: Layout,
    book_keys: Sequence[str] = BOOK,
) -> DataFrame:
    """Extract data rows from the valid workbooks of one layout, with one cell column per field."""
    matches_kind = F.col("kind") == layout.kind
    sheet_keys = [*book_keys, "sheet_index", "sheet"]
    positional = [field for field in layout.fields if field.position is not None]
    named = [field for field in layout.fields if field.position is None]

    headers = F.col("header")["text"]
    col_indices = F.array(
        *((F.array_position(headers, f.header) - 1).cast("int") for f in named)
    )
    valid_workbooks = validation_results.filter(
        matches_kind & (F.col("fault") == NO_FAULT)
    )
    mappings = valid_workbooks.select(
        *sheet_keys, "header_at", col_indices.alias("found_at")
    )

    # Extract positional fields before the join so it does not have to carry the full cells array.
    rows = sheet_rows.filter(matches_kind & has_content()).withColumns(
        {field.name: F.get("cells", field.position) for field in positional}
    )
    return (
        lookup_join(rows, mappings, sheet_keys)
        .filter(place() > F.col("header_at"))
        .withColumns(
            {f.name: F.get("cells", F.col("found_at")[i]) for i, f in enumerate(named)}
        )
        .drop("cells", "error", "header_at", "found_at", "sheet", "sheet_index")
    )


def flatten_cell(cell: str) -> list[Column]:
    """Flatten a cell struct into ``cell_text``, ``cell_num``, ``cell_ts`` and ``cell_flag``."""
    return [F.col(cell)[field].alias(f"cell_{field}") for field in CELL_FIELDS]


def summarize_header_layouts(validation_results: DataFrame) -> DataFrame:
    """Count workbooks and data rows per kind and distinct header row."""

    def find_last_non_empty_position(headers: Column) -> Column:
        return F.array_max(
            F.transform(headers, lambda text, i: F.when(text != "", i + 1))
        )

    headers = F.col("texts")
    layout = F.concat_ws(
        "|", F.slice(headers, 1, F.zeroifnull(find_last_non_empty_position(headers)))
    )
    return (
        validation_results.filter(F.col("header").isNotNull())
        .withColumn("texts", F.transform("header", heading))
        .groupBy("kind", layout.alias("layout"))
        .agg(
            F.count("*").alias("workbooks"),
            F.count_if(F.col("fault") == NO_FAULT).alias("sound_workbooks"),
            F.sum("data_rows").alias("data_rows"),
            F.min("path").alias("first_path"),
        )
    )
