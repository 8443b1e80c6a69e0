"""Compare every plan that has an exact result with its reference SQL."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from filmstrata.plans import streams
from filmstrata.plans.index import PLANS, get_reference_sql
from filmstrata.plans.snapshot import read_table
from filmstrata.schema import DAY
from filmstrata.sources.catalog import create_database
from tests.compare import assert_same_rows, rows_of, run_sql

# Maps each snapshot fixture to the Spark session config used to run the plans against it.
SNAPSHOT_CONFIGS = {
    "medium_snapshot": {},
    "odd_snapshot": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "small_snapshot": {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
    },
    "empty_snapshot": {},
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield result futures for the selected tests. Plans run concurrently because small ones leave most cores idle."""

    def run_plan(name, data_dir, config):
        session = spark.newSession()
        for key, value in config.items():
            session.conf.set(key, value)
        create_database(session, f"plan_{uuid.uuid4().hex}", use=True)
        return PLANS[name](session, data_dir).toArrow()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    cases = [(params["name"], params["snapshot"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, snapshot): pool.submit(
                run_plan,
                name,
                request.getfixturevalue(snapshot),
                SNAPSHOT_CONFIGS[snapshot],
            )
            for name, snapshot in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, plan in PLANS.items() if get_reference_sql(plan)]
)
@pytest.mark.parametrize("snapshot", SNAPSHOT_CONFIGS)
def test_plan_matches_reference_sql(request, results, snapshot, name):
    expected = run_sql(
        get_reference_sql(PLANS[name]), request.getfixturevalue(snapshot)
    )

    assert_same_rows(results[name, snapshot].result(), expected)


@pytest.mark.parametrize("partition_column", [None, DAY])
def test_multi_file_table_streams_with_or_without_partitioning(
    spark, odd_snapshot, tmp_path, partition_column
):
    df = read_table(spark, odd_snapshot, "bronze_movies").repartition(5)
    df.write.parquet(
        str(tmp_path / "bronze_movies.parquet"), partitionBy=partition_column
    )

    result = streams.stream_bronze_to_silver(spark, str(tmp_path))

    assert_same_rows(result, run_sql(streams.STREAM_BRONZE_TO_SILVER_SQL, odd_snapshot))


@pytest.mark.parametrize("snapshot", SNAPSHOT_CONFIGS)
def test_file_stream_ingests_records_exactly_once_with_gapless_keys(
    spark, request, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    result = streams.stream_raw_to_bronze(spark, data_dir)
    expected = run_sql(streams.RECORDS_BY_ORIGIN_SQL, data_dir)

    assert_same_rows(result.select(*expected.schema.names), expected)
    assert rows_of(result.select("surrogatekey")) == [
        (key,) for key in range(1, expected.num_rows + 1)
    ]
    assert all(
        timestamp.date() == day
        for timestamp, day in rows_of(result.select("ingesttime", "p_ingestdate"))
    )
