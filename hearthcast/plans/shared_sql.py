"""Shared DuckDB SQL fragments used to build each job's reference query.

The queries specify a job's expected output and favour clarity over scalability. They read each table
through a view of the same name.
"""

from collections.abc import Iterable, Sequence

from hearthcast.profiles import DISTRICT, FEED_NAMES, HOUSE, DatasetProfile

DAY = "CAST(epoch_ms(epoch_ms(record_ts)) AS DATE)"
HOUR = "to_timestamp(floor(epoch_ms(record_ts) / 3600000) * 3600)"
ORDER_BY_MESSAGE = "ORDER BY record_ts, message_id"


def comma_separated(items: Iterable[str]) -> str:
    return ", ".join(items)


def all_finite(columns: Iterable[str]) -> str:
    return " AND ".join(f"isfinite(CAST({name} AS DOUBLE))" for name in columns)


def finite_or_null(value: str) -> str:
    return (
        f"CASE WHEN isfinite(CAST({value} AS DOUBLE)) THEN CAST({value} AS DOUBLE) END"
    )


def parse_decimal(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({text} AS DOUBLE)')} END"


def usable(profile: DatasetProfile) -> str:
    return (
        f"(FROM {profile.table} WHERE {all_finite([*profile.features, profile.label])})"
    )


def scorable(profile: DatasetProfile) -> str:
    return f"(FROM {profile.table} WHERE {all_finite(profile.features)})"


def decoded(topic: str, numeric_fields: Sequence[str] = ()) -> str:
    """Build a subquery that parses the integer ``id`` and ``numeric_fields`` from a topic's JSON payloads.

    It also adds ``doc``, which is null unless the payload is a JSON object.
    """

    def extract_field(name: str, json_types: str, sql_type: str) -> str:
        path = f"'$.{name}'"
        return f"CASE WHEN json_type(doc, {path}) IN ({json_types}) THEN TRY_CAST(doc ->> {path} AS {sql_type}) END"

    field_exprs = [
        f"{finite_or_null(extract_field(name, _NUMBER_TYPES, 'DOUBLE'))} AS {name}"
        for name in numeric_fields
    ]
    return f"""(
        SELECT {comma_separated(["*", extract_field("id", _INTEGER_TYPES, "BIGINT") + " AS id", *field_exprs])}
        FROM (
            SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS doc
            FROM {topic}
        )
    )"""


_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_NUMBER_TYPES = f"{_INTEGER_TYPES}, 'DOUBLE'"


def complete_messages(
    topic: str, required: Sequence[str], optional: Sequence[str] = ()
) -> str:
    return (
        f"(FROM {decoded(topic, [*required, *optional])} WHERE {all_finite(required)})"
    )


HOUSE_REQUESTS = complete_messages("house_requests", HOUSE.wire_fields)
LABELLED_REQUESTS = complete_messages(
    "district_requests", [*DISTRICT.wire_fields, "actual_price"]
)

VALID_RESULTS = f"""(
    SELECT *, predicted_price - actual_price AS true_error, abs(coalesce(error, 0)) * 100 AS error_k
    FROM {complete_messages("district_results", ["actual_price", "predicted_price"], ["error", "error_percentage"])}
    WHERE id IS NOT NULL
)"""

DASHBOARD_MESSAGES = f"""(
    SELECT row_number() OVER ({ORDER_BY_MESSAGE}) AS id, message_id, record_ts, sender_id,
           coalesce(prediction, 0) AS prediction,
           {comma_separated(f"coalesce({wire_field}, 0) AS {name}" for wire_field, name in FEED_NAMES.items())}
    FROM {decoded("house_predictions", ["prediction", *FEED_NAMES])}
    WHERE doc IS NOT NULL
)"""


def tree_traversal_cte(
    relation: str, features: Sequence[str], model_filter: str
) -> str:
    """Build a recursive CTE that scores ``relation`` with each complete model matching ``model_filter``.

    It defines ``inputs`` (the rows, each with a ``row_no``), ``steps`` (every tree node visited), ``leaves``,
    and ``scored`` (each row with each model's ``prediction``, null where a feature is not finite).
    """
    return f"""
    WITH RECURSIVE
    inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no, [{comma_separated(features)}]::DOUBLE[] AS x FROM {relation}),
    models AS (SELECT model_id, model_path FROM saved_models WHERE has_metadata AND ({model_filter})),
    nodes AS MATERIALIZED (
        SELECT model_path, tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM forest_trees JOIN models USING (model_id)
    ),
    steps AS (
        SELECT row_no, tree_id, node, NULL::INTEGER AS tested, 0.0::DOUBLE AS parent_price
        FROM inputs, nodes WHERE node = 0 AND {all_finite(features)}
        UNION ALL
        SELECT row_no, tree_id, CASE WHEN x[feature_index + 1] <= threshold THEN left_child ELSE right_child END,
               feature_index, mean_price
        FROM steps JOIN nodes USING (tree_id, node) JOIN inputs USING (row_no)
        WHERE feature_index >= 0
    ),
    leaves AS (
        SELECT row_no, model_path, tree_id, mean_price
        FROM steps JOIN nodes USING (tree_id, node) WHERE feature_index < 0
    ),
    predictions AS (
        SELECT row_no, model_path,
               list_reduce(list(mean_price ORDER BY tree_id), lambda a, b: a + b) / count(*) AS prediction
        FROM leaves GROUP BY ALL
    ),
    scored AS (FROM (FROM inputs, models) LEFT JOIN predictions USING (row_no, model_path))
    """


def scoring_cte(relation: str, features: Sequence[str], model_path: str) -> str:
    return tree_traversal_cte(relation, features, f"model_path = '{model_path}'")


def r2(error: str, actual: str) -> str:
    return f"CASE WHEN max({actual}) > min({actual}) THEN 1 - avg(({error}) ** 2) / var_pop({actual}) END"


def exact_quantiles(relation: str, features: Sequence[str], n_buckets: int) -> str:
    """Select ``feature``, ``k`` and ``cut``, the feature's finite value at rank ceil(k * n / n_buckets)."""
    return f"""(
        SELECT feature, k, sorted[(k * len(sorted) + {n_buckets - 1}) // {n_buckets}] AS cut
        FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM {unpivot_features(relation, features)} GROUP BY ALL),
             range(1, {n_buckets}) AS cuts(k)
    )"""


def unpivot_features(
    relation: str, features: Sequence[str], columns: Sequence[str] | None = None
) -> str:
    """Unpivot ``relation`` to one row per finite ``value``, with its ``feature`` and 0-based index ``place``."""
    return f"""(
        FROM (
            SELECT *, unnest({list(features)}) AS feature, unnest(range({len(features)})) AS place,
                   unnest([{comma_separated(columns or features)}]::DOUBLE[]) AS value
            FROM {relation}
        )
        WHERE isfinite(value)
    )"""


CSV_LINES = """
    WITH lines AS (
        SELECT *, row_number() OVER (PARTITION BY folder, file_id ORDER BY line_no) = 1 AS is_header,
               list_transform(
                   regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1),
                   lambda cell: replace(regexp_replace(cell, '"((?:[^"]|"")*)"?', '\\1', 'g'), '""', '"')
               ) AS cells
        FROM csv_lines WHERE trim(line, ' ') <> ''
    ),
    headers AS (SELECT folder, file_id, cells AS header FROM lines WHERE is_header)
"""
