"""Batch scoring of uploaded files, and lookup of comparable listings that support a predicted price."""

import logging
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_count,
    repeat,
    size,
    stddev_pop,
    struct,
    transform,
    translate,
    trim,
    when,
)

from hearthcast.functions import csv_cells
from hearthcast.functions.metrics import varies
from hearthcast.functions.numbers import decimal_value
from hearthcast.models.forest import predict_with_selected_forest
from hearthcast.operators.csv_lines import (
    FILE_KEY,
    extract_file_headers,
    drop_blank_lines,
)
from hearthcast.operators.frames import with_columns_evaluated_once, literal_array
from hearthcast.operators.lookup import Lookup
from hearthcast.operators.messages import filter_complete_requests
from hearthcast.operators.neighbours import nearest_items
from hearthcast.profiles import DISTRICT, DOLLARS_PER_UNIT, HOUSE
from hearthcast.sources.csv_files import stage_lines
from hearthcast.sources.model_store import ModelStore
from hearthcast.sources.tables import read_balanced, read_table
from hearthcast.storage import resolve_job_dir, materialize, write_table

log = logging.getLogger(__name__)

NUM_COMPARABLES = 5
HEADERLESS_FOLDER = "legacy"

# Models for scoring uploads, in order of preference: path, wire fields, CSV header names, dollars per unit.
_PATHS, _WIRE_FIELDS, _HEADER_NAMES, _DOLLARS = zip(
    ("house/model", HOUSE.wire_fields, HOUSE.features, 1),
    ("district/model", DISTRICT.wire_fields, DISTRICT.wire_fields, DOLLARS_PER_UNIT),
)
_INPUT_COLUMNS = [f"input_{index}" for index in range(max(map(len, _WIRE_FIELDS)))]


def _resolve_file_layouts(lines: DataFrame) -> Lookup:
    """Resolve each file's ``model``, input positions (``places``), ``width`` and missing inputs per model (``lacks``)."""
    is_headerless = col("folder") == HEADERLESS_FOLDER
    lowercase_header = transform(
        "header",
        lambda name: translate(
            trim(name), string.ascii_uppercase, string.ascii_lowercase
        ),
    )
    column_names = when(is_headerless, lit([*HOUSE.features, HOUSE.label])).otherwise(
        lowercase_header
    )
    headers = extract_file_headers(lines).rows.select(
        *FILE_KEY,
        when(~is_headerless, col("header_no")).alias("header_no"),
        column_names.alias("names"),
    )

    def find_column_index(name: Column) -> Column:
        return (array_position("names", lower(name)) - 1).cast("int")

    required_columns = [lit(list(names)) for names in _HEADER_NAMES]
    missing_columns = array(
        *(
            F.filter(names, lambda name: find_column_index(name) < 0)
            for names in required_columns
        )
    )
    model_index = coalesce(
        *(
            when(size(missing_columns[index]) == 0, index)
            for index in range(len(required_columns))
        )
    )
    input_indices = transform(
        get(array(*required_columns), model_index), find_column_index
    )
    layout_columns = {
        "model": model_index,
        "places": input_indices,
        "width": size("names"),
        "lacks": missing_columns,
    }
    return Lookup(headers.withColumns(layout_columns).drop("names"), FILE_KEY)


def price_files(lines: DataFrame, store: ModelStore, job_dir: str) -> DataFrame:
    """Predict a price for every data line, using the model that matches its file's header.

    Overwrites ``job_dir``/files with copies of the files that match a model, with status and price appended.
    Writes a per-file report to ``job_dir``/report with the number of priced lines or the missing input columns.
    """
    forests = store.load_all([store.find(path) for path in _PATHS])
    aligned_forests = [
        forest.with_inputs(fields).renamed(_INPUT_COLUMNS[: len(fields)])
        for forest, fields in zip(forests, _WIRE_FIELDS)
    ]
    layouts = _resolve_file_layouts(lines)
    parsed_lines = with_columns_evaluated_once(
        layouts.attach(drop_blank_lines(lines), spread_by="line_no"),
        {"cells": csv_cells.split_cells(col("line"))},
    )
    inputs = {
        name: when(size("places") <= index, 0.0).otherwise(
            decimal_value(get("cells", get("places", index)))
        )
        for index, name in enumerate(_INPUT_COLUMNS)
    }
    scored = parsed_lines.withColumn(
        "price", predict_with_selected_forest(aligned_forests, col("model"), inputs)
    )
    status = (
        when(col("line_no") == col("header_no"), "header")
        .when(col("model").isNull(), "no_model")
        .when(size("cells") != col("width"), "wrong_cell_count")
        .when(col("price").isNull(), "bad_input")
        .otherwise("priced")
    )
    price_usd = when(
        status == "priced",
        col("price") * literal_array(_DOLLARS, "double")[col("model")],
    )
    model_path = literal_array(_PATHS, "string")[col("model")].alias("model_path")
    priced = materialize(
        scored.select(
            *FILE_KEY,
            "line_no",
            "line",
            model_path,
            status.alias("status"),
            price_usd.alias("price_usd"),
        )
    )

    is_header = col("status") == "header"
    closing_quote = repeat(lit('"'), regexp_count("line", lit('"')) % 2)
    appended_cells = when(is_header, "status,price_usd").otherwise(
        concat("status", lit(","), concat_ws("", "price_usd"))
    )
    output_lines = priced.filter(col("model_path").isNotNull()).withColumn(
        "line", concat("line", closing_quote, lit(","), appended_cells)
    )
    stage_lines(output_lines.select(*FILE_KEY, "line_no", "line"), f"{job_dir}/files")
    counts = priced.groupBy(*FILE_KEY, "model_path").agg(
        count_if(col("status") == "priced").alias("n_priced")
    )
    missing_by_model = when(
        col("model").isNull(), map_from_arrays(lit(list(_PATHS)), col("lacks"))
    )
    write_table(
        counts.join(
            layouts.rows.select(*FILE_KEY, missing_by_model.alias("lacks")), FILE_KEY
        ),
        f"{job_dir}/report",
    )
    log.info("Wrote the priced files and their report to %s", job_dir)
    return priced.filter(~is_header).drop("line")


def score_uploaded_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each uploaded file with the saved model that matches it, and return its data lines with prices."""
    store = ModelStore(spark, catalog_dir=data_dir)
    return price_files(
        read_balanced(spark, data_dir, "csv_lines"),
        store,
        resolve_job_dir(spark, out_dir),
    )


def comparable_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest listings for each valid request, scaling each feature by its standard deviation."""
    houses = HOUSE.usable(read_table(spark, data_dir, HOUSE.table))
    listings = materialize(
        houses.select(HOUSE.key, HOUSE.label, *HOUSE.as_wire_fields()).distinct()
    )
    stddevs = listings.agg(
        *(when(varies(col(name)), stddev_pop(name)) for name in HOUSE.wire_fields)
    ).first()
    scaled_features = [
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(HOUSE.wire_fields, stddevs)
    ]
    point = array(*scaled_features).alias("point")
    valid_requests = filter_complete_requests(
        read_balanced(spark, data_dir, "house_requests"), HOUSE.wire_fields
    )
    requests = materialize(valid_requests.select("message_id", point))
    items = listings.select(point, struct(HOUSE.key, HOUSE.label).alias("item"))
    matched = requests.join(nearest_items(requests, items, NUM_COMPARABLES), "point")
    ranked = matched.select("message_id", posexplode("matches").alias("place", "match"))
    return ranked.select(
        "message_id",
        (col("place") + 1).alias("match_rank"),
        "match.item.*",
        "match.distance",
    )
