"""Load model directories and replace them atomically.

A model directory contains either an MLlib pipeline (a vector assembler and a random forest regressor)
saved by training, or a table of tree nodes exported from the catalog tables. In both formats, a
``metadata`` subdirectory marks the save as complete.

A replacement model is written to a hidden release subdirectory and activated by updating the pointer
file with a single rename. If a save is interrupted at any point, either the old or the new model
still loads. The top-level files are updated afterwards for clients that load them directly with MLlib.
"""

import logging
import time
import uuid
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from hearthcast.models.forest import MAX_NODES, Forest
from hearthcast.storage import Files

log = logging.getLogger(__name__)

NODE_SCHEMA = "tree_id long, node int, feature_index int, threshold double, left_child int, right_child int, mean_price double"
NODE_COLUMNS = [field.split()[0] for field in NODE_SCHEMA.split(", ")]

_MAX_BYTES_PER_NODE = 256
_ORIGIN_FILE = "_origin.json"
_POINTER_FILE = "_release.json"
_MODEL_SUBDIRS = ("metadata", "stages", "nodes")
_NODE_TABLE_CLASS = "hearthcast.NodeTable"
_ASSEMBLER_CLASS = "org.apache.spark.ml.feature.VectorAssembler"
_FOREST_CLASS = "org.apache.spark.ml.regression.RandomForestRegressionModel"


class ModelNotFound(FileNotFoundError):
    def __init__(self, searched_paths: Iterable[str]):
        super().__init__(
            f"No complete model was found. Tried: {', '.join(searched_paths)}."
        )


def _release(files: Files, folder: str) -> str:
    """Return the release directory named by the pointer file, or ``folder`` itself if there is no pointer."""
    release_name = files.read_published(f"{folder}/{_POINTER_FILE}")
    return f"{folder}/{release_name}" if release_name else folder


def is_model_complete(files: Files, folder: str) -> bool:
    return files.count_children(f"{_release(files, folder)}/metadata") > 0


def _metadata(files: Files, folder: str) -> dict:
    return files.read_json(
        f"{folder}/metadata/{files.children(f'{folder}/metadata')[0]}"
    )


def _read_pipeline_stages(files: Files, folder: str) -> tuple[list[str], str]:
    """Return a saved pipeline's input columns and the directory of its forest stage."""
    stage_dirs = [
        f"{folder}/stages/{name}" for name in files.children(f"{folder}/stages")
    ]
    stage_metadata = [_metadata(files, stage_dir) for stage_dir in stage_dirs]
    if [metadata["class"] for metadata in stage_metadata] != [
        _ASSEMBLER_CLASS,
        _FOREST_CLASS,
    ]:
        raise ValueError(
            f"{folder} is not a pipeline of a vector assembler and a regression forest."
        )
    return stage_metadata[0]["paramMap"]["inputCols"], stage_dirs[1]


def feature_names(files: Files, folder: str) -> list[str]:
    """Return the feature names of the model in ``folder``, in model input order."""
    folder = _release(files, folder)
    metadata = _metadata(files, folder)
    return (
        metadata["feature_names"]
        if metadata["class"] == _NODE_TABLE_CLASS
        else _read_pipeline_stages(files, folder)[0]
    )


def _check_node_count(n_nodes: int) -> None:
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"The trees have more than {MAX_NODES} nodes, which is too many to serve."
        )


def collect_nodes(nodes: DataFrame) -> pa.Table:
    """Collect tree nodes to the driver, raising if there are too many to broadcast to the executors."""
    node_table = nodes.limit(MAX_NODES + 1).toArrow()
    _check_node_count(node_table.num_rows)
    return node_table


def _read_nodes(files: Files, folder: str) -> pa.Table:
    """Read a Parquet node table on the driver, since executors cannot access a driver-local copy."""
    _check_node_count(files.size(folder) // _MAX_BYTES_PER_NODE)
    parts = [
        pq.ParquetFile(pa.BufferReader(files.read_bytes(f"{folder}/{name}")))
        for name in files.children(folder)
    ]
    _check_node_count(sum(part.metadata.num_rows for part in parts))
    return pa.concat_tables(part.read() for part in parts)


def load_model(spark: SparkSession, folder: str) -> Forest:
    """Load the model in ``folder``, retrying if it is replaced during the read."""
    files = Files(spark)
    while True:
        release = _release(files, folder)
        try:
            forest = _read_model(files, release)
        except (OSError, ValueError, LookupError, Py4JJavaError):
            if _release(files, folder) == release:
                raise
        else:
            if _release(files, folder) == release:
                return forest


def _read_model(files: Files, folder: str) -> Forest:
    if not is_model_complete(files, folder):
        raise ModelNotFound([folder])
    metadata = _metadata(files, folder)
    if metadata["class"] == _NODE_TABLE_CLASS:
        return Forest.from_nodes(
            metadata["feature_names"], _read_nodes(files, f"{folder}/nodes")
        )
    input_cols, forest_dir = _read_pipeline_stages(files, folder)
    node_table = _read_nodes(files, f"{forest_dir}/data").flatten().flatten()
    if pc.any(pc.greater_equal(node_table["nodeData.split.numCategories"], 0)).as_py():
        raise ValueError(
            f"{folder} splits on categories; only numeric splits can be served."
        )
    threshold = pc.list_flatten(
        pc.list_slice(
            node_table["nodeData.split.leftCategoriesOrThreshold"],
            0,
            1,
            return_fixed_size_list=True,
        )
    )
    fields = ("id", "split.featureIndex", "leftChild", "rightChild", "prediction")
    node_id, feature_index, left, right, prediction = (
        node_table[f"nodeData.{name}"] for name in fields
    )
    return Forest.from_nodes(
        input_cols,
        pa.table(
            [
                node_table["treeID"],
                node_id,
                feature_index,
                threshold,
                left,
                right,
                prediction,
            ],
            NODE_COLUMNS,
        ),
    )


def load_first_model(spark: SparkSession, folders: Sequence[str]) -> Forest:
    """Load the first complete model found in ``folders``."""
    files = Files(spark)
    for folder in folders:
        if is_model_complete(files, folder):
            log.info("Using the model at %s", folder)
            return load_model(spark, folder)
    raise ModelNotFound(folders)


def origin(files: Files, folder: str) -> str | None:
    """Return the store path that the model in ``folder`` was copied from, if any."""
    return files.read_published(f"{_release(files, folder)}/{_ORIGIN_FILE}")


def copy_model(
    spark: SparkSession, source: str, target: str, copied_from: str | None = None
) -> None:
    """Copy the model directory ``source`` to ``target``."""
    files = Files(spark)
    _publish_atomically(
        spark,
        target,
        lambda staging_dir: files.copy(_release(files, source), staging_dir),
        copied_from,
    )


def save_nodes(
    nodes: DataFrame, names: Sequence[str], target: str, copied_from: str | None = None
) -> None:
    """Save a DataFrame of tree nodes as a model directory."""
    spark = nodes.sparkSession

    def write(staging_dir: str) -> None:
        nodes.select(NODE_COLUMNS).write.parquet(f"{staging_dir}/nodes")
        Files(spark).write_json(
            f"{staging_dir}/metadata/model.json",
            {"class": _NODE_TABLE_CLASS, "feature_names": list(names)},
        )

    _publish_atomically(spark, target, write, copied_from)


def _publish_atomically(
    spark: SparkSession,
    target: str,
    write: Callable[[str], None],
    copied_from: str | None,
) -> None:
    """Write a model to a hidden staging directory, then publish it at ``target`` with a single rename."""
    files, target = Files(spark), target.rstrip("/")
    parent, separator, name = target.rpartition("/")
    hidden_prefix = f"{parent}{separator}_{name}"
    release_id = (
        f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    )
    target_exists = files.exists(target)
    if target_exists and (
        files.is_file(target) or not set(files.children(target)) <= set(_MODEL_SUBDIRS)
    ):
        raise FileExistsError(
            f"{target} holds something other than a model, and is not replaced."
        )
    staging_dir = (
        f"{target}/_release-{release_id}"
        if target_exists
        else f"{hidden_prefix}.new-{release_id}"
    )
    write(staging_dir)
    files.write_json(f"{staging_dir}/{_ORIGIN_FILE}", copied_from)
    if not is_model_complete(files, staging_dir):
        raise OSError(f"The model for {target} is incomplete after saving it.")
    if target_exists:
        files.publish_json(f"{target}/{_POINTER_FILE}", f"_release-{release_id}")
        _promote_release(
            files, staging_dir, target, f"{hidden_prefix}.replaced-{release_id}"
        )
    else:
        files.rename_to_new(staging_dir, target)
    log.info("Saved a model at %s", target)


def _promote_release(files: Files, release: str, target: str, backup_dir: str) -> None:
    """Copy ``release`` to the top level of ``target``, moving the previous files to ``backup_dir`` for rollback.

    Metadata is moved out first and copied in last, so MLlib never sees a mix of two models.
    """
    files.make_folder(backup_dir)
    for subdir in _MODEL_SUBDIRS:
        if files.exists(f"{target}/{subdir}"):
            files.rename(f"{target}/{subdir}", f"{backup_dir}/{subdir}")
    for subdir in reversed(_MODEL_SUBDIRS):
        if files.exists(f"{release}/{subdir}"):
            files.copy(f"{release}/{subdir}", f"{target}/{subdir}")
