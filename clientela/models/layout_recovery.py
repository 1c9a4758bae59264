"""Suggest column mappings for workbooks with layout drift, based on profiles of valid workbooks.

Each field is profiled by its most common header, most common position and distribution of cell
shapes. In a rejected workbook, the header row is the row with the most known headers. Every column
of that sheet is then scored against every field by header, content and position, and fields are
greedily assigned to columns. Suggestions need manual review; no data is loaded from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions.cells import has_number, trim
from clientela.layouts import LAYOUTS, Layout
from clientela.operators import sheets
from clientela.plans.joins import lookup_join
from clientela.plans.ordering import top_n_per_group
from clientela.plans.staging import stage

WORKBOOK_KEY = list(sheets.BOOK)
SHEET_KEY = [*WORKBOOK_KEY, "sheet_index", "sheet"]
HEADER_WEIGHT = 0.4
CONTENT_WEIGHT = 0.4
POSITION_WEIGHT = 0.2
# Minimum number of known headers in a header row, and minimum score to map a column to a field.
MIN_HEADERS = 2
MIN_SCORE = 0.3


def shape(cell: Column) -> Column:
    """Classify a cell into a small fixed set of value patterns; null if it has no usable value."""
    text, number = trim(cell["text"]), cell["num"]
    char_flags = (
        text.rlike(pattern).cast("int") for pattern in (r"\d", r"\p{Ll}", " ")
    )
    text_shape = (
        F.when(text.contains("@"), "address")
        .when(text.rlike(r"^\d{1,4}[/.-]\d\d?[/.-]\d"), "date")
        .when(
            text != "",
            F.concat_ws(
                " ", F.lit("text"), F.ceil(F.log2(F.length(text))), *char_flags
            ),
        )
    )
    magnitude = F.floor(F.log10(F.abs(number) + 1))
    is_integer = number == F.rint(number)
    number_shape = (
        F.when(is_integer & number.between(1990, 2100), "year")
        .when(number == 0, "zero")
        .otherwise(F.concat_ws(" ", F.lit("number"), magnitude, is_integer))
    )
    return (
        F.when(text.isNotNull(), text_shape)
        .when(has_number(cell), number_shape)
        .when(cell["ts"].isNotNull(), "date")
        .when(cell["flag"].isNotNull(), "flag")
    )


def recover_layouts(
    sheet_rows: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the suggested sheet, header row and column for each field of each rejected workbook.

    ``header_row`` is null if no header is detected, and ``position`` is null if no available column
    reaches ``MIN_SCORE``. ``score`` ranges from 0 to 1.
    """
    validation_results = stage(
        sheets.inspect_workbooks(sheet_rows, WORKBOOK_KEY, layouts)
    )
    # Safe to broadcast: there is only one profile per layout field.
    profiles = F.broadcast(
        stage(field_profiles(sheet_rows, validation_results, layouts))
    )
    rejected = validation_results.filter(F.col("fault") != sheets.NO_FAULT).select(
        *WORKBOOK_KEY, "fault"
    )
    cells = stage(
        lookup_join(sheet_rows, rejected, WORKBOOK_KEY, "left_semi")
        .select(
            *SHEET_KEY, "row_index", F.posexplode("cells").alias("position", "cell")
        )
        .withColumns({"shape": shape(F.col("cell")), "text": _folded("cell.text")})
        .filter(F.col("shape").isNotNull())
        .select(
            *SHEET_KEY,
            "row_index",
            "position",
            "shape",
            "text",
            F.col("cell.text").alias("written")
        )
    )
    best_sheets = stage(_select_best_sheets(cells, validation_results))
    max_fields = max(len(layout.fields) for layout in layouts)
    bindings = _assign_fields_to_columns(
        _candidates(lookup_join(cells, best_sheets, SHEET_KEY), profiles, layouts),
        max_fields,
    )
    fields = F.explode(
        sheets.layout_value_by_kind(layouts, lambda layout: F.lit(layout.columns))
    )
    return (
        rejected.withColumn("field", fields)
        .join(best_sheets, WORKBOOK_KEY, "left")
        .join(bindings, [*WORKBOOK_KEY, "field"], "left")
    )


def field_profiles(
    sheet_rows: DataFrame,
    validation_results: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Compute ``usual_header``, ``usual_position`` and the shape distribution per kind and field."""

    def build_bindings(layout: Layout) -> Column:
        header_texts = F.col("header")["text"]
        positions = (
            (
                F.array_position(header_texts, f.header) - 1
                if f.position is None
                else F.lit(f.position)
            )
            for f in layout.fields
        )
        return F.map_from_arrays(
            F.lit(layout.columns), F.array(*positions).cast("array<int>")
        )

    valid_workbooks = validation_results.filter(
        F.col("fault") == sheets.NO_FAULT
    ).withColumn("bindings", sheets.layout_value_by_kind(layouts, build_bindings))
    field_positions = F.explode("bindings").alias("field", "position")
    field_modes = (
        valid_workbooks.select("kind", "header", field_positions)
        .groupBy("kind", "field")
        .agg(
            F.mode(_folded(F.get("header.text", "position")), True).alias(
                "usual_header"
            ),
            F.mode("position", True).alias("usual_position"),
        )
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("kind", "field"))
    shape_distributions = (
        lookup_join(
            sheet_rows,
            valid_workbooks.select(*SHEET_KEY, "header_at", "bindings"),
            SHEET_KEY,
        )
        .filter(sheets.place() > F.col("header_at"))
        .select("kind", "cells", field_positions)
        .select("kind", "field", F.get("cells", "position").alias("cell"))
        .groupBy("kind", "field", shape(F.col("cell")).alias("shape"))
        .count()
        .dropna()
        .withColumn("share", share)
        .groupBy("kind", "field")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shape", "share"))).alias(
                "usual_shapes"
            )
        )
    )
    return field_modes.join(shape_distributions, ["kind", "field"], "left")


def _folded(text: Column | str) -> Column:
    """Normalise case, punctuation and whitespace, which often change when a header is reworded."""
    return F.trim(F.regexp_replace(F.upper(text), r"[^\p{L}\p{N}]+", " "))


def _select_best_sheets(cells: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Select each workbook's sheet with the best ``header_row``, falling back to the most cells."""
    known_headers = (
        validation_results.filter(F.col("fault") == sheets.NO_FAULT)
        .select("kind", F.explode(F.transform("header.text", _folded)).alias("text"))
        .filter(F.col("text") != "")
        .groupBy("kind", "text")
        .count()
    )
    hits = F.col("hits")
    header_row = F.min(F.when(hits >= MIN_HEADERS, F.struct(-hits, "row_index")))[
        "row_index"
    ]
    sheet_stats = (
        lookup_join(cells, known_headers, ["kind", "text"], "left")
        .groupBy(*SHEET_KEY, "row_index")
        .agg(F.count("count").alias("hits"), F.count("*").alias("cells"))
        .groupBy(*SHEET_KEY)
        .agg(
            header_row.alias("header_row"),
            F.max(F.when(hits >= MIN_HEADERS, hits)).alias("hits"),
            F.sum("cells").alias("cells"),
        )
    )
    sort_order = [F.desc("hits"), F.desc("cells"), "sheet_index", "sheet"]
    return top_n_per_group(sheet_stats, WORKBOOK_KEY, sort_order, 1).select(
        *SHEET_KEY, "header_row"
    )


def _candidates(
    cells: DataFrame, profiles: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Score each column against each field. Sheet width bounds the row count per workbook."""
    row_index = F.col("row_index")
    header_row = F.coalesce("header_row", F.lit(-1))
    column_profiles = (
        cells.groupBy(*WORKBOOK_KEY, "position", "shape")
        .agg(
            F.count_if(row_index > header_row).alias("cells"),
            F.max(F.when(row_index == header_row, F.col("written"))).alias("header"),
        )
        .groupBy(*WORKBOOK_KEY, "position")
        .agg(
            F.max("header").alias("header"),
            F.sum("cells").alias("cells"),
            F.sort_array(F.collect_list(F.struct("shape", "cells"))).alias("shapes"),
        )
    )

    def add_overlap(acc: Column, observed: Column) -> Column:
        """Add one term of the Bhattacharyya coefficient between two shape distributions."""
        expected_share = F.try_element_at("usual_shapes", observed["shape"])
        return acc + F.zeroifnull(
            F.sqrt(expected_share * F.try_divide(observed["cells"], "cells"))
        )

    headers = _folded("header"), F.col("usual_header")
    max_length = F.greatest(*map(F.length, headers))
    header_score = F.zeroifnull(1 - F.try_divide(F.levenshtein(*headers), max_length))
    content_score = F.aggregate("shapes", F.lit(0.0), add_overlap)
    base_score = header_score * HEADER_WEIGHT + content_score * CONTENT_WEIGHT

    # Columns mapped by position shift together, so find the shift with the highest total base score.
    support = F.round(
        F.sum("evidence").over(Window.partitionBy(*WORKBOOK_KEY, "shift")), 6
    )
    shift_sort_key = F.struct("support", -F.abs("shift"), "shift")
    common_shift = F.max_by("shift", shift_sort_key).over(
        Window.partitionBy(*WORKBOOK_KEY)
    )
    is_positional = sheets.layout_value_by_kind(
        layouts, lambda layout: layout.by_position
    )
    position_score = F.when(
        is_positional, 1 / (1 + F.abs(F.col("shift") - common_shift))
    )
    score = F.coalesce(
        F.col("evidence") + position_score * POSITION_WEIGHT,
        F.col("evidence") / (1 - POSITION_WEIGHT),
    )
    return (
        lookup_join(column_profiles, profiles, ["kind"])
        .withColumns(
            {
                "evidence": base_score,
                "shift": F.col("position") - F.col("usual_position"),
            }
        )
        .withColumn("support", support)
        .select(
            *WORKBOOK_KEY,
            "field",
            "position",
            "header",
            F.round(score, 4).alias("score")
        )
        .filter(F.col("score") >= MIN_SCORE)
    )


def _assign_fields_to_columns(candidates: DataFrame, max_fields: int) -> DataFrame:
    """Greedily match candidates by descending score, skipping already assigned fields and columns.

    Each other field uses at most one column, so the top ``max_fields`` candidates per field suffice.
    """

    def append_if_unassigned(acc: Column, entry: Column) -> Column:
        candidate = entry["binding"]
        is_field_assigned = F.array_contains(acc["field"], candidate["field"])
        is_column_assigned = F.array_contains(acc["position"], candidate["position"])
        return F.when(is_field_assigned | is_column_assigned, acc).otherwise(
            F.array_append(acc, candidate)
        )

    top_candidates = top_n_per_group(
        candidates, [*WORKBOOK_KEY, "field"], [F.desc("score"), "position"], max_fields
    )
    binding = F.struct("field", "position", "header", "score").alias("binding")
    ranked = top_candidates.groupBy(*WORKBOOK_KEY).agg(
        F.sort_array(F.collect_list(F.struct(-F.col("score"), binding))).alias("ranked")
    )
    empty_bindings = F.array().cast(
        "array<struct<field:string, position:int, header:string, score:double>>"
    )
    return ranked.select(
        *WORKBOOK_KEY,
        F.inline(F.aggregate("ranked", empty_bindings, append_if_unassigned))
    )
