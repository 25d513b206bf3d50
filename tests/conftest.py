import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession in a non-UTC time zone to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hearthcast tests")
        .config("spark.driver.memory", "8g")
        # Disable the optimizing JIT compiler: its overhead outweighs the benefit for thousands of short queries.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def own_tables(tmp_path, tiny_tables) -> Path:
    """Create a directory for test-specific tables, with symlinks to the standard saved models."""
    tables_dir = tmp_path / "tables"
    tables_dir.mkdir()
    for name in ("saved_models.parquet", "forest_trees.parquet"):
        (tables_dir / name).symlink_to(Path(tiny_tables) / name)
    return tables_dir


@pytest.fixture
def setting(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_setting(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield override_setting
    for name, value in original_settings.items():
        spark.conf.set(name, value)
