"""Tests for the JDBC metric store, using an in-memory Derby database in the Spark JVM."""

import uuid
from contextlib import closing

import pytest
from py4j.protocol import Py4JJavaError
from aerotally.plans.dashboard.metric_jobs import searched_destinations
from aerotally.sinks.metric_store import JDBC_SETTINGS_PREFIX, JdbcMetricStore
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import make_airport, search


@pytest.fixture
def url(spark, configure, tmp_path) -> str:
    """Return the JDBC URL of a new database seeded with a duplicate key and another job's key."""
    java = spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    # Derby stores each user's tables in a separate schema. "analyst" is a dummy test user.
    configure(
        {
            f"{JDBC_SETTINGS_PREFIX}table": "figures",
            f"{JDBC_SETTINGS_PREFIX}user": "analyst",
        }
    )
    # As in many databases, string comparisons here ignore case and trailing spaces.
    options = (
        "create=true;user=analyst;territory=en_US;collation=TERRITORY_BASED:PRIMARY"
    )
    jdbc_connection = java.sql.DriverManager.getConnection(f"{jdbc_url};{options}")
    with closing(jdbc_connection) as connection:
        statement = connection.createStatement()
        statement.execute(
            "CREATE TABLE figures (keyv VARCHAR(40) NOT NULL, payload VARCHAR(2000))"
        )
        statement.execute(
            "INSERT INTO figures VALUES ('search_arrcity', 'old'), ('search_arrcity', 'older'), "
            "('hotels', NULL)"
        )
    return jdbc_url


def test_metric_with_special_characters_replaces_only_its_own_key(spark, tables, url):
    source = tables(
        searches=[search()], airports=[make_airport("BBB", "O'Hare'); -- 北京")]
    )
    searched_destinations(spark, source, store=url)
    assert collect_sorted_rows(JdbcMetricStore(spark, url).read()) == [
        ("hotels", None),
        (
            "search_arrcity",
            "[{'cityname':'O'Hare'); -- 北京','peoplesnum':1,'timesnum':1}]",
        ),
    ]


def test_rejected_entry_rolls_back_transaction(spark, url):
    store = JdbcMetricStore(spark, url)
    before = collect_sorted_rows(store.read())
    entries = [("search_arrcity", "new"), ("hotels", "too long" * 1000)]
    with pytest.raises(Py4JJavaError, match="truncation"):
        store.replace(spark.createDataFrame(entries, "keyv string, payload string"))
    assert collect_sorted_rows(store.read()) == before


def test_keys_can_be_counted_and_deleted(spark, url):
    store = JdbcMetricStore(spark, url)
    assert store.count("search_arrcity") == 2

    store.delete("search_arrcity", "never stored")
    assert collect_sorted_rows(store.read()) == [("hotels", None)]


def test_preserves_keys_differing_only_in_case_or_trailing_spaces(spark, url):
    store = JdbcMetricStore(spark, url)
    store.delete("search_arrcity", "hotels")
    for entry in [
        ("OBRT", None),
        ("obrt ", "padded"),
        ("obrt", "old"),
        ("obrt", "new"),
    ]:
        store.replace(
            spark.createDataFrame([entry], "keyv string, payload string").coalesce(1)
        )
    assert collect_sorted_rows(store.read()) == [
        ("OBRT", None),
        ("obrt", "new"),
        ("obrt ", "padded"),
    ]
    assert store.count("obrt") == 1
