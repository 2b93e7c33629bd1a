"""Shared fixtures for the Spark session and test data."""

import pytest
from pyspark.sql import SparkSession

from shoptrail.operators.cleaning import clean_actions, clean_users
from shoptrail.session import build_session
from shoptrail.sources.csv_files import read_actions, read_users
from tests.awkward_tables import generate_edge_case_tables
from tests.support import sample_folder, write_tables

SMALL_ACTION_LOG = """\
date,user_id,session_id,page_id,action_time,search_keyword,click_category_id,click_product_id,\
order_category_ids,order_product_ids,pay_category_ids,pay_product_ids,city_id
2019-03-01,1,s1,1,2019-03-01 10:00:00,phone,-1,-1,,,,,1
2019-03-01,1,s1,2,2019-03-01 10:00:10,,7,70,,,,,1
2019-03-01,1,s1,1,2019-03-01 10:00:20,,7,71,,,,,1
2019-03-01,1,s1,2,2019-03-01 10:00:30,,-1,-1,"7,8","70,80",,,1
2019-03-01,2,s2,1,2019-03-01 11:00:00,,8,80,,,,,2
2019-03-01,2,s2,3,2019-03-01 11:00:05,,8,81,,,,,2
2019-03-01,2,s2,2,2019-03-01 11:00:15,,-1,-1,8,80,,,2
2019-03-01,2,s2,4,2019-03-01 11:00:31,,-1,-1,,,"8,9","80,90",2
2019-03-01,1,s3,2,2019-03-01 23:59:58,tea,-1,-1,,,,,1
2019-03-02,1,s3,3,2019-03-02 00:00:03,,5,50,,,,,1
2019-03-02,2,s4,,2019-03-02 09:00:00,phone,-1,-1,,,,,2
2019-03-02,9,s5,1,2019-03-02 09:30:00,,5,51,,,,,3
"""

# Synthetic users.
SMALL_USER_EXPORT = """\
user_id,username,name,age,professional,city,sex
1,u1,User One,25,student,北京,Male
2,u2,User Two,61,teacher,上海,female
2,u2,User Two,61,teacher,上海,female
"""


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session with a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.retainedJobs": "3000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def idle_dir(tmp_path_factory) -> str:
    """Create a data folder with analysis tasks but no other input rows."""
    tasks = generate_edge_case_tables()["analysis_tasks"]
    return write_tables(tmp_path_factory.mktemp("idle"), analysis_tasks=tasks)


@pytest.fixture(scope="session")
def small_csv_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    (folder / "actions.csv").write_text(SMALL_ACTION_LOG, encoding="utf-8")
    (folder / "users.csv").write_text(SMALL_USER_EXPORT, encoding="utf-8")
    return folder


@pytest.fixture(scope="session")
def small_actions(spark, small_csv_dir):
    """Return cleaned actions for five sessions whose metrics are easy to compute by hand."""
    return clean_actions(read_actions(spark, str(small_csv_dir / "actions.csv")))


@pytest.fixture(scope="session")
def small_users(spark, small_csv_dir):
    return clean_users(read_users(spark, str(small_csv_dir / "users.csv")))
