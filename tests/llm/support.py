"""Small test corpora and shared helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row record content node label spans start stop words window score hit kept ids chunk count found key "
    "fingerprint component_id filter_word filter_bits quality leader size"
).split()

Document = tuple[int | None, str | None]


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghilmnoprstué"
) -> str:
    """Generate random words, in sentences of about ten words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with null and empty texts, null and duplicate ids, a duplicate row and a very long text."""
    duplicate_row = (9003, generate_text(9003, 120))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n "),
        duplicate_row,
        duplicate_row,
        (9003, generate_text(9004, 120)),
        (None, generate_text(9005, 120)),
        (None, None),
        (9006, "ÉCOLE Straße 你好 🙂\x00\r\n"),
        (9007, generate_text(9007, 40_000)),
    ]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    ids, texts = zip(*rows) if rows else ((), ())
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return df.repartition(3).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, converting arrays and structs to tuples."""

    def to_hashable(value):
        items = value.values() if isinstance(value, dict) else value
        return (
            tuple(map(to_hashable, items)) if isinstance(value, dict | list) else value
        )

    return Counter(
        map(to_hashable, df.select(*columns or df.columns).toArrow().to_pylist())
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def to_contiguous_ranges(positions: Iterable[int]) -> tuple[tuple[int, int], ...]:
    """Merge positions into maximal contiguous [start, stop) ranges."""
    indices = set(positions)
    starts = sorted(i for i in indices if i - 1 not in indices)
    stops = sorted(i + 1 for i in indices if i + 1 not in indices)
    return tuple(zip(starts, stops))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
