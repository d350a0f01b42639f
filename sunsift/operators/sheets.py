"""What daily and design files share: finding cells by the header, and typing them.

A file is a set of sheet rows ``(upload_id, row_no, cells)`` whose row 1 is its header. Files are
never gathered: each header becomes a list of positions that is joined to the data rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, transform

from sunsift.functions.cells import parse_cell
from sunsift.functions.text import strip
from sunsift.operators.joins import lookup
from sunsift.operators.partitioning import repartition_if_small
from sunsift.schemas import FILE_ROW_KEY


def extract_headers(sheet_rows: DataFrame) -> DataFrame:
    """The stripped ``titles`` of every upload that has a header row."""
    # As the output of a generator they are computed once, not inlined into every use.
    titles = explode(F.array(transform("cells", strip)))
    return sheet_rows.filter("row_no = 1").select("upload_id", titles.alias("titles"))


def summarize_files(sheet_rows: DataFrame) -> DataFrame:
    """Every upload with its ``titles``, none if it has no header, and its ``data_rows``."""
    sizes = sheet_rows.groupBy("upload_id").agg(
        expr("count_if(row_no > 1) AS data_rows")
    )
    return sizes.join(extract_headers(sheet_rows), "upload_id", "left").withColumn(
        "titles", expr("coalesce(titles, array())")
    )


def map_cells_to_fields(
    sheet_rows: DataFrame, layouts: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """The data rows with a text column ``<field>_cell`` for each field.

    ``layouts`` gives each upload's ``positions`` of the fields, counted from 1, with 0 for a field
    that it lacks. Such uploads give no rows.
    """
    complete = layouts.filter("array_min(positions) > 0").select(
        "upload_id", "positions"
    )
    data_rows = repartition_if_small(sheet_rows.filter("row_no > 1"), FILE_ROW_KEY)
    return lookup(data_rows, complete, ["upload_id"], "inner").selectExpr(
        *FILE_ROW_KEY,
        *(
            f"get(cells, int(positions[{i}]) - 1) AS {name}_cell"
            for i, name in enumerate(fields)
        ),
    )


def with_parsed_values(
    rows: DataFrame, types: Mapping[str, str], thousands_commas: bool = False
) -> DataFrame:
    """Add a typed column ``<field>`` read from ``<field>_cell``, for each field of ``types``.

    The cells of one type are parsed as one array, which keeps the generated code small enough for
    the JVM to compile.
    """
    fields_by_type = defaultdict(list)
    for name, sql_type in types.items():
        fields_by_type[sql_type].append(name)

    arrays, values = {}, {}
    for sql_type, names in fields_by_type.items():
        array = f"values_{len(arrays)}"
        arrays[array] = _parse_cells(names, sql_type, thousands_commas)
        values.update({name: f"{array}[{i}] AS {name}" for i, name in enumerate(names)})
    return rows.withColumns(arrays).selectExpr(
        *rows.columns, *(values[name] for name in types)
    )


def _parse_cells(names: Sequence[str], sql_type: str, thousands_commas: bool) -> Column:
    cells = expr(f"array({', '.join(f'{name}_cell' for name in names)})")
    return transform(cells, lambda cell: parse_cell(cell, sql_type, thousands_commas))
