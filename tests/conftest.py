import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from sigmaloom.plans.inputs import TABLES
from sigmaloom.session import build_session
from tests.support import SPLIT_SETTINGS, override_spark_conf

# Synthetic skew: a third of the readings are reassigned to one product, machine and day, some of them
# as duplicates of a single reading. Nulls are also injected into every payload field.
_HOT_KEY_PREDICATE = "seq_no % 3 = 0"
_DUPLICATE_PREDICATE = "seq_no % 12 = 0"
_SKEWED_TABLES = {
    "readings": f"""
        SELECT seq_no, if(seq_no % 4 = 0, TIMESTAMP '2024-03-01 03:00:01', arrived_utc) AS arrived_utc,
               CASE WHEN {_DUPLICATE_PREDICATE} THEN '2024-03-01 12:00:00' WHEN seq_no % 53 = 0 THEN NULL
                    WHEN {_HOT_KEY_PREDICATE} THEN '2024-03-01' || time_text[11:] ELSE time_text END AS time_text,
               CASE WHEN seq_no % 59 = 0 THEN NULL WHEN {_HOT_KEY_PREDICATE} THEN 'HOT' ELSE machine_id END AS machine_id,
               CASE WHEN seq_no % 61 = 0 THEN NULL WHEN {_HOT_KEY_PREDICATE} THEN 'HOT' ELSE product_id END AS product_id,
               CASE WHEN {_DUPLICATE_PREDICATE} THEN 5 WHEN seq_no % 67 <> 0 THEN md_length END AS md_length,
               CASE WHEN {_DUPLICATE_PREDICATE} THEN 50 WHEN seq_no % 71 <> 0 THEN td_position END AS td_position,
               CASE WHEN {_DUPLICATE_PREDICATE} THEN 50.9 WHEN seq_no % 73 = 0 THEN NULL
                    WHEN {_HOT_KEY_PREDICATE} THEN round(50 + sin(seq_no) + (seq_no // 400 % 2) + 9 * (seq_no % 411 = 0)::INT, 3)
                    ELSE thickness END AS thickness,
               CASE WHEN {_DUPLICATE_PREDICATE} THEN 60 WHEN seq_no % 79 <> 0 THEN line_speed END AS line_speed
        FROM original ORDER BY hash(seq_no)""",
    "day_limits": "FROM original UNION ALL SELECT 'HOT', '2024-03-01', 50, 0.5, 51.5, 48.5, 50.6708, 49.3292",
    "limit_lines": """
        FROM original UNION ALL
        SELECT DISTINCT file_name, written_utc,
               json_object('product_id', 'HOT', 'date_key', '2024-03-01', 'ucl_d', 50 + hour(written_utc) / 24)::TEXT
        FROM original""",
    "roll_inspections": """
        FROM original UNION ALL
        SELECT -hours, 'HOT', 'HOT', TIMESTAMP '2024-03-01' + to_hours(hours), TIMESTAMP '2024-03-01 12:00:00', true
        FROM range(1, 15) spans(hours)""",
    "events": """
        FROM original UNION ALL
        SELECT * REPLACE (7 AS event_id, TIMESTAMP '2024-01-15 10:00:00.5' AS ts, 'click' AS event_type, 900 AS value)
        FROM original WHERE event_id % 2 = 0""",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Python workers need to import the library and the fake destinations used in tests.
    root = str(Path(__file__).resolve().parent.parent)
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [root, os.environ.get("PYTHONPATH")])
    )
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def splitting(spark: SparkSession) -> Iterator[None]:
    """Lower the skew thresholds so the largest groups in a tiny table are treated as hot keys."""
    with override_spark_conf(spark, SPLIT_SETTINGS):
        yield


@pytest.fixture(params=["whole", "split"])
def either_path(request: pytest.FixtureRequest) -> None:
    """Run a test once with plain windows and once with hot series split into blocks."""
    if request.param == "split":
        request.getfixturevalue("splitting")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def skewed_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _derive_tables(small_dir, tmp_path_factory.mktemp("skewed"), _SKEWED_TABLES)


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _derive_tables(
        small_dir,
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(TABLES, "FROM original LIMIT 0"),
    )


def _derive_tables(source_dir: str, target_dir: Path, queries: dict[str, str]) -> str:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE OR REPLACE VIEW original AS FROM '{source_dir}/{name}.parquet'"
            )
            connection.execute(
                f"COPY ({queries.get(name, 'FROM original')}) TO '{target_dir}/{name}.parquet'"
            )
    return str(target_dir)
