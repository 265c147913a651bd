import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from intentloop import schemas
from intentloop.session import configured, create_local_session
from tests.support import CLUSTER_LIKE_CONF, append_rows

# Columns that may be null.
NULLABLE_COLUMNS = {
    "golden_texts": ["text", "category"],
    "inference_log": [
        "request_id",
        "model_version",
        "input_text",
        "predicted_category",
    ],
    "corrections": [
        "request_id",
        "text",
        "category",
        "corrected_category",
        "model_version",
    ],
    "correction_posts": ["body"],
    "predict_calls": ["header_id", "body", "response"],
    "tracking_runs": ["run_name", "params", "tags", "metrics"],
    "model_versions": ["run_id", "aliases", "tags", "created_at"],
    "console_lines": ["raw_line"],
}

# Columns to skew by assigning the same value to a third of the rows.
SKEWED_COLUMNS = {
    "golden_texts": ["text"],
    "inference_log": ["request_id", "input_text"],
    "corrections": ["request_id"],
    "tracking_runs": ["start_time"],
    "model_versions": ["run_id"],
    "console_lines": ["job_name"],
}


@pytest.fixture(scope="session", autouse=True)
def the_end_of_the_sample_tables_is_now():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("INTENTLOOP_NOW", "2025-07-01T00:00:00Z")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
    session = create_local_session(
        4, {"spark.checkpoint.dir": checkpoint_dir, "spark.log.level": "ERROR"}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough(spark, tiny, tmp_path_factory) -> str:
    """The tiny tables, shuffled across several files, with hot keys, nulls and duplicate rows."""
    source_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    for name in schemas.TABLE_SCHEMAS:
        table = pq.read_table(f"{tiny}/{name}.parquet")
        rows = table.to_pylist()
        hot_values = rows[0] | {"request_id": "shared-id"}
        for row in rows:
            row |= {
                column: hot_values[column]
                for column in SKEWED_COLUMNS.get(name, [])
                if rng.random() < 1 / 3
            }
            row |= {
                column: None
                for column in NULLABLE_COLUMNS.get(name, [])
                if rng.random() < 0.05
            }
        if name in ("inference_log", "corrections"):
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        for part in range(3):
            append_rows(
                source_dir, name, pa.Table.from_pylist(rows[part::3], table.schema)
            )
    return str(source_dir)


@pytest.fixture
def as_on_a_cluster(spark):
    with configured(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def source(spark, tmp_path) -> Path:
    """An empty source location where a test can write its own input rows."""
    return tmp_path / "source"


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")
