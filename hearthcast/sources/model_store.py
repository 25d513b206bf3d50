"""The model store: list saved models, resolve which one to serve and register new versions.

Each store has ``STORE/model_current``, numbered ``STORE/models/version_N`` and the legacy
``STORE/model``. Models are stored in the catalog tables ``saved_models`` and ``forest_trees``, in
directories under a root, or both. The tables are read-only: all writes go to the root, whose
directories shadow catalog entries with the same path. The root thus acts as a working copy of the store.
"""

import logging
import os
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    size,
    struct,
    substring_index,
    unix_millis,
    when,
)

from hearthcast.models.forest import Forest
from hearthcast.operators.frames import create_small_df
from hearthcast.sources import model_files
from hearthcast.sources.model_files import ModelNotFound
from hearthcast.sources.tables import read_table
from hearthcast.storage import Files, new_shared_path, temporary_folders

log = logging.getLogger(__name__)

# Directory layout of a store.
CURRENT_MODEL_PATH = "model_current"
VERSION_PREFIX = "models/version_"
LEGACY_MODEL_PATH = "model"

MAX_LISTED_MODELS = 100_000

# Exceptions raised when a model location is unreachable or contains corrupt files.
_MODEL_READ_ERRORS = (OSError, ValueError, KeyError, PySparkException, Py4JJavaError)

_VERSION_PATH = rf"[^/]*/{VERSION_PREFIX}([0-9]+)"
_LISTING_SCHEMA = "model_id long, model_path string, saved_ms long, has_metadata boolean, feature_names array<string>"


@dataclass(frozen=True)
class SavedModel:
    """A model store entry. ``model_id`` is ``None`` for models stored as directories under the root."""

    model_id: int | None
    model_path: str
    saved_ms: int
    has_metadata: bool
    feature_names: list[str]

    @property
    def store(self) -> str:
        return self.model_path.partition("/")[0]

    @property
    def version(self) -> int | None:
        version_match = re.fullmatch(_VERSION_PATH, self.model_path)
        return int(version_match[1]) if version_match else None

    @property
    def recency(self) -> tuple[bool, int]:
        """Tie-breaking sort key: directories rank above catalog entries, then higher IDs above lower ones."""
        return self.model_id is None, self.model_id or 0


def _to_local_uri(folder: str) -> str:
    """Convert a path without a scheme to a ``file://`` URI, or it would resolve to the cluster's default file system."""
    return folder if re.match(r"\w+:", folder) else f"file://{os.path.abspath(folder)}"


def model_search_paths(store: str) -> list[str]:
    """Return the paths searched for a store's model, in priority order."""
    return [
        f"{store}/{CURRENT_MODEL_PATH}",
        f"{store}/{VERSION_PREFIX}*",
        f"{store}/{LEGACY_MODEL_PATH}",
    ]


def resolve_served_models(listing_df: DataFrame) -> DataFrame:
    """Return the model to serve for each store, along with its ``source`` (``none`` if no model is eligible)."""
    path = col("model_path")
    store = substring_index(path, "/", 1)
    version = nullif(
        regexp_extract(path, rf"\A{_VERSION_PATH}\z", 1), lit("")
    ).try_cast("decimal(38, 0)")
    preference = (
        when(path == concat(store, lit(f"/{CURRENT_MODEL_PATH}")), 3)
        .when(version.isNotNull(), 2)
        .when(path == concat(store, lit(f"/{LEGACY_MODEL_PATH}")), 1)
    )
    candidate = struct(
        preference.alias("preference"),
        version.alias("version"),
        col("model_id").isNull().alias("is_folder"),
        "model_id",
        "model_path",
        size("feature_names").alias("n_features"),
    )
    is_eligible = col("has_metadata") & preference.isNotNull()
    best_df = listing_df.groupBy(store.alias("store")).agg(
        F.max(when(is_eligible, candidate)).alias("best")
    )
    sources = array(*map(lit, ("none", "legacy", "version", "current")))
    source = sources[coalesce("best.preference", lit(0))]
    return best_df.select(
        "store",
        source.alias("source"),
        "best.model_id",
        "best.model_path",
        "best.n_features",
    )


class ModelStore:
    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        catalog_dir: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.catalog_dir = catalog_dir
        self._files = Files(spark)
        self._catalog_entries: list[SavedModel] | None = None

    def _catalog(self) -> DataFrame:
        if not self.catalog_dir:
            return create_small_df(self.spark, [], _LISTING_SCHEMA)
        return read_table(self.spark, self.catalog_dir, "saved_models").select(
            "model_id",
            "model_path",
            unix_millis("saved_at").alias("saved_ms"),
            "has_metadata",
            "feature_names",
        )

    def _folders(self) -> list[SavedModel]:
        entries = []
        for store in self._files.children(self.root) if self.root else []:
            names = [
                name
                for name in self._files.children(f"{self.root}/{store}")
                if name in (CURRENT_MODEL_PATH, LEGACY_MODEL_PATH)
            ]
            names += [
                f"models/{name}"
                for name in self._files.children(f"{self.root}/{store}/models")
            ]
            for name in names:
                folder = f"{self.root}/{store}/{name}"
                is_complete = model_files.is_model_complete(self._files, folder)
                features = (
                    model_files.feature_names(self._files, folder)
                    if is_complete
                    else []
                )
                entries.append(
                    SavedModel(
                        None,
                        f"{store}/{name}",
                        self._files.modified_ms(folder),
                        is_complete,
                        features,
                    )
                )
        return entries

    def listing(self) -> DataFrame:
        """Return all entries as a DataFrame, including incomplete models."""
        folder_entries = self._folders()
        if not folder_entries:
            return self._catalog()
        unshadowed_df = self._catalog().filter(
            ~col("model_path").isin([entry.model_path for entry in folder_entries])
        )
        return unshadowed_df.unionByName(
            create_small_df(self.spark, map(asdict, folder_entries), _LISTING_SCHEMA)
        )

    def catalog_entries(self) -> list[SavedModel]:
        """Return the catalog entries, cached after the first read."""
        if self._catalog_entries is None:
            rows = (
                self._catalog().limit(MAX_LISTED_MODELS + 1).collect()
                if self.catalog_dir
                else []
            )
            if len(rows) > MAX_LISTED_MODELS:
                raise ValueError(
                    f"The catalog lists more than {MAX_LISTED_MODELS} models."
                )
            self._catalog_entries = [SavedModel(**row.asDict()) for row in rows]
        return self._catalog_entries

    def entries(self) -> list[SavedModel]:
        """Return all entries, including incomplete models."""
        folder_entries = self._folders()
        shadowed_paths = {entry.model_path for entry in folder_entries}
        return [
            entry
            for entry in self.catalog_entries()
            if entry.model_path not in shadowed_paths
        ] + folder_entries

    def complete_models(self, store: str) -> list[SavedModel]:
        matches = [
            entry
            for entry in self.entries()
            if entry.has_metadata and entry.model_path.startswith(f"{store}/")
        ]
        return sorted(matches, key=lambda entry: entry.recency)

    def find(self, model_path: str) -> SavedModel:
        """Return the most recent complete entry at ``model_path``."""
        matches = [
            entry
            for entry in self.entries()
            if entry.has_metadata and entry.model_path == model_path
        ]
        if not matches:
            raise ModelNotFound([model_path])
        return max(matches, key=lambda entry: entry.recency)

    def resolve(self, store: str) -> SavedModel:
        """Return the model to serve: the current model, falling back to the highest version, then the legacy model."""
        resolved = (
            resolve_served_models(self.listing()).filter(col("store") == store).first()
        )
        if resolved is None or resolved.model_path is None:
            raise ModelNotFound(model_search_paths(store))
        return self.find(resolved.model_path)

    def _catalog_nodes(self, models: Sequence[SavedModel]) -> DataFrame:
        trees_df = read_table(self.spark, self.catalog_dir, "forest_trees")
        filtered_df = trees_df.filter(
            col("model_id").isin([model.model_id for model in models])
        )
        nodes_df = filtered_df.select(
            "model_id", "tree_id", posexplode("nodes").alias("node", "fields")
        )
        return nodes_df.select("model_id", "tree_id", "node", "fields.*").select(
            "model_id", *model_files.NODE_COLUMNS
        )

    def load_all(self, models: Sequence[SavedModel]) -> list[Forest]:
        """Load multiple models, reading those stored in the catalog in a single scan."""
        catalog_models = [model for model in models if model.model_id is not None]
        node_table = (
            model_files.collect_nodes(self._catalog_nodes(catalog_models))
            if catalog_models
            else None
        )
        return [
            (
                model_files.load_model(self.spark, self.folder(model.model_path))
                if model.model_id is None
                else Forest.from_nodes(
                    model.feature_names,
                    node_table.filter(pc.field("model_id") == model.model_id),
                )
            )
            for model in models
        ]

    def load(self, model_path: str) -> Forest:
        return self.load_all([self.find(model_path)])[0]

    def locate(
        self,
        model_path: str,
        explicit: str | None = None,
        local_copy: str | None = None,
    ) -> tuple[str, Forest]:
        """Return ``(source, model)`` for the first readable source: ``explicit``, the ``shared`` store, then ``local``.

        ``local_copy`` is a directory on the driver. Unreachable or unreadable locations are skipped.
        """
        loaders = {
            "explicit": (
                explicit,
                lambda: model_files.load_model(self.spark, explicit),
            ),
            "shared": (model_path, lambda: self.load(model_path)),
            "local": (
                local_copy,
                lambda: model_files.load_model(self.spark, _to_local_uri(local_copy)),
            ),
        }
        for source, (location, load) in loaders.items():
            if location:
                try:
                    forest = load()
                except _MODEL_READ_ERRORS as exc:
                    log.warning(
                        "Passing over the %s model %s: %s",
                        source,
                        location,
                        str(exc).partition("\n")[0],
                    )
                else:
                    log.info("Serving the %s model %s", source, location)
                    return source, forest
        raise ModelNotFound(location for location, _ in loaders.values() if location)

    def load_first(
        self,
        model_path: str,
        explicit: str | None = None,
        local_copy: str | None = None,
    ) -> Forest:
        """Load from the ``explicit`` directory, falling back to the store's ``model_path``, then ``local_copy``."""
        return self.locate(model_path, explicit, local_copy)[1]

    def keep_local_copy(self, model_path: str, local_copy: str) -> None:
        """Copy a model to a directory on the driver and verify that the copy loads with the same node count."""
        model = self.find(model_path)
        target = _to_local_uri(local_copy)
        with temporary_folders(self.spark):
            # Executors write the nodes, so stage them on shared storage first.
            staging_dir = f"{new_shared_path(self.spark, 'model')}/copy"
            self.copy_to(model, staging_dir)
            model_files.copy_model(self.spark, staging_dir, target, model_path)
        if len(model_files.load_model(self.spark, target).value) != len(
            self.load(model_path).value
        ):
            raise OSError(f"The copy of {model_path} at {local_copy} is incomplete.")

    def folder(self, model_path: str) -> str:
        if not self.root:
            raise ValueError(
                "This store has no root folder, and can only be read from its catalog."
            )
        if {"", ".", ".."} & set(model_path.split("/")):
            raise ValueError(f"{model_path!r} is not a path inside the store.")
        return f"{self.root}/{model_path}"

    def release_name(self, model: SavedModel) -> str:
        """Return the path a model was originally saved under, even after it is promoted to current."""
        copied_from = model.model_id is None and model_files.origin(
            self._files, self.folder(model.model_path)
        )
        return copied_from or model.model_path

    def make_current(self, model: SavedModel) -> None:
        """Promote a model by copying it to its store's current model path, leaving the original in place."""
        current_path = f"{model.store}/{CURRENT_MODEL_PATH}"
        if model.model_path == current_path:
            return
        self.copy_to(model, self.folder(current_path))
        log.info("%s is now %s", model.model_path, current_path)

    def copy_to(self, model: SavedModel, target: str) -> None:
        """Export a model to the ``target`` directory on shared storage."""
        if model.model_id is None:
            model_files.copy_model(
                self.spark, self.folder(model.model_path), target, model.model_path
            )
        else:
            model_files.save_nodes(
                self._catalog_nodes([model]),
                model.feature_names,
                target,
                model.model_path,
            )

    def add_version(self, store: str, source_folder: str) -> SavedModel:
        """Copy a model directory into the store as its next version. Numbers of incomplete saves are not reused."""
        versions = [
            entry.version or 0 for entry in self.entries() if entry.store == store
        ]
        model_path = f"{store}/{VERSION_PREFIX}{max(versions, default=0) + 1}"
        model_files.copy_model(self.spark, source_folder, self.folder(model_path))
        return self.find(model_path)


def load_catalog_model(spark: SparkSession, data_dir: str, model_path: str) -> Forest:
    """Load one model from the catalog tables in ``data_dir``."""
    return ModelStore(spark, catalog_dir=data_dir).load(model_path)
