import shutil
from pathlib import Path

import pytest

from filmstrata.cli import COMMANDS, main
from filmstrata.commands import REPORTS
from filmstrata.lake import Lake
from filmstrata.plans.__main__ import main as run_plan
from filmstrata.plans.lookups import LANGUAGE_LOOKUP_SQL
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.rows import document


def run_cli(lake, *args):
    main(
        ["--root", lake.root, "--database", lake.database, *map(str, args)], lake.spark
    )


def count_rows(lake, folder):
    return lake.spark.read.parquet(lake.folder(folder)).count()


@pytest.fixture(scope="module")
def refreshed(spark, medium_snapshot, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")), "command_line")
    run_cli(lake, "land-uploads", f"{medium_snapshot}/movie_files.parquet")
    run_cli(lake, "rebuild", "--run-time", "2024-03-19T06:00")
    run_cli(
        lake, "add-deliveries", f"{medium_snapshot}/movie_deliveries.parquet", "monday"
    )
    return lake


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main(["--root", "unused", name, "--help"])

    assert COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_refreshed_lake(spark, refreshed, tmp_path, name):
    run_cli(refreshed, "report", name, "--output", tmp_path / "report")

    assert spark.read.parquet(str(tmp_path / "report")).isEmpty() == (
        name == "reconcile"
    )


@pytest.mark.parametrize(
    ("command", "folder"),
    [
        ("quarantine-files", "file_quarantine"),
        ("load-tagged export monday", "tagged_bronze"),
        ("load-strictly monday", "strict/destination=budget_quarantine"),
        ("split-by-verdict", "by_verdict"),
        ("store-distinct", "distinct_silver"),
        ("store-language-keys", "keyed_silver"),
        ("rebuild-current", "current_movies"),
        ("repair-genre-names", "bronze_with_genre_names"),
    ],
)
def test_commands_write_auxiliary_tables(refreshed, command, folder):
    run_cli(refreshed, *command.split())

    assert count_rows(refreshed, folder) > 0


@pytest.mark.parametrize("load", ["load-new", "load-all monday"])
def test_step_by_step_commands_keep_bronze_and_silver_consistent(
    lake, small_snapshot, load
):
    run_cli(lake, "backfill", f"{small_snapshot}/movie_deliveries.parquet")
    for command in (
        load,
        "release-quarantine",
        "repair-budgets",
        "remove-repeats",
        "mark-duplicates",
    ):
        run_cli(lake, *command.split())
    run_cli(lake, "merge-statuses", f"{small_snapshot}/status_updates.parquet")
    run_cli(lake, "mark-duplicates", "--since", "2024-03-17")
    run_cli(lake, "rebuild-days", "2024-03-12", "2024-03-14")
    run_cli(lake, "compact", "2024-03-12", "2024-03-18")
    run_cli(lake, "rebuild-lookups")

    assert not lake.silver.read().isEmpty()
    assert not lake.junction.read().isEmpty()
    assert REPORTS["reconcile"](lake).isEmpty()


def test_deliveries_update_lookups_and_current_movies_without_bronze(
    lake, small_snapshot
):
    run_cli(lake, "rebuild-lookups", "--without-duplicates")
    run_cli(
        lake, "extend-lookups", f"{small_snapshot}/movie_deliveries.parquet", "monday"
    )
    run_cli(lake, "update-current", f"{small_snapshot}/movie_deliveries.parquet")

    assert all(
        count_rows(lake, folder)
        for folder in ("genres", "movie_genres", "languages", "current_movies")
    )


def test_files_from_folder_are_ingested_once(lake, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export.json").write_text(document({"Id": 7}))

    for _ in range(2):
        run_cli(lake, "land-folder", tmp_path / "in")
        run_cli(lake, "follow-files")
    run_cli(lake, "report", "file-checks")

    assert rows_of(lake.bronze.read().select("surrogatekey", "movie.id")) == [(1, 7)]
    assert "export.json" in capsys.readouterr().out


def test_batch_loaded_folders_survive_rebuild_and_block_streaming_ingestion(
    lake, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export.json").write_text(document({"Id": 7}))

    for batch_id in ("monday", "tuesday"):
        run_cli(lake, "add-folder", tmp_path / "in", batch_id)
    rows_before_rebuild = rows_of(lake.bronze.read().select("surrogatekey", "status"))
    run_cli(lake, "rebuild")

    assert rows_before_rebuild == [(1, "duplicated"), (2, "duplicated")]
    assert (
        rows_of(lake.bronze.read().select("surrogatekey", "status"))
        == rows_before_rebuild
    )
    with pytest.raises(SystemExit, match="again"):
        run_cli(lake, "follow-files")


def test_streaming_lake_rejects_batch_ingestion_of_raw_files(lake, tmp_path):
    for movie_id in (1, 2):
        (tmp_path / f"in{movie_id}").mkdir()
        (tmp_path / f"in{movie_id}" / f"{movie_id}.json").write_text(
            document({"Id": movie_id})
        )
    run_cli(lake, "land-folder", tmp_path / "in1")
    run_cli(lake, "follow-files")

    with pytest.raises(SystemExit, match="again"):
        run_cli(lake, "add-folder", tmp_path / "in2", "monday")
    run_cli(lake, "land-folder", tmp_path / "in2")
    with pytest.raises(SystemExit, match="again"):
        run_cli(lake, "rebuild")
    run_cli(lake, "follow-files")

    assert rows_of(lake.bronze.read().select("movie.id")) == [(1,), (2,)]


def test_added_field_survives_duplicate_marking_archiving_and_raw_restore(
    lake, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export.json").write_text(
        document({"Id": 7, "RunTime": 5400, "Budget": 1, "Rating": 6.5})
    )

    run_cli(lake, "add-folder", tmp_path / "in", "monday")
    run_cli(lake, "declare-fields", "Rating double")
    for batch_id in ("tuesday", "wednesday"):
        run_cli(lake, "add-folder", tmp_path / "in", batch_id)
    for command in (
        ["convert-seconds"],
        ["compact-by-key"],
        ["archive", "2999-01-01"],
        ["restore-raw"],
    ):
        run_cli(lake, *command)
    assert (
        count_rows(lake, "bronze_archive"),
        rows_of(lake.silver.read().select("runtime")),
    ) == (2, [(90,)] * 3)
    run_cli(lake, "rebuild")

    bronze_df = lake.spark.table(lake.bronze.name).select(
        "surrogatekey", "movie.rating", "status"
    )
    assert rows_of(bronze_df) == [
        (1, None, "non_duplicated"),
        (2, 6.5, "duplicated"),
        (3, 6.5, "duplicated"),
    ]


def test_empty_lake_can_be_extended(lake, small_snapshot):
    run_cli(
        lake,
        "add-deliveries",
        f"{small_snapshot}/movie_deliveries.parquet",
        "monday",
        "--extend",
    )

    assert all(
        count_rows(lake, folder)
        for folder in ("bronze", "silver", "genres", "movie_genres", "languages")
    )
    assert REPORTS["reconcile"](lake).isEmpty()


def test_rejects_missing_lake_and_reversed_date_range(lake):
    with pytest.raises(SystemExit, match="no lake"):
        run_cli(lake, "report", "daily-quality")
    with pytest.raises(ValueError, match="ends before"):
        run_cli(lake, "rebuild-days", "2024-02-02", "2024-02-01")


@pytest.mark.parametrize(
    ("command", "table", "folders"),
    [
        ("follow-bronze", "bronze_movies", ["silver", "rejected", "duplicate_marks"]),
        ("follow-statuses", "status_updates", ["status_log"]),
        ("follow-deliveries", "movie_deliveries", ["genre_usage", "quality_periods"]),
    ],
)
def test_rerunning_streaming_command_adds_no_rows(
    lake, small_snapshot, tmp_path, command, table, folders
):
    (tmp_path / "in").mkdir()
    shutil.copy(Path(small_snapshot, f"{table}.parquet"), tmp_path / "in")

    run_cli(lake, command, tmp_path / "in")
    counts = [count_rows(lake, folder) for folder in folders]
    run_cli(lake, command, tmp_path / "in")

    assert all(counts)
    assert [count_rows(lake, folder) for folder in folders] == counts


def test_runs_plan_by_name(spark, small_snapshot, tmp_path):
    run_plan(
        ["language_lookup", small_snapshot, "--output", str(tmp_path / "result")], spark
    )

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(LANGUAGE_LOOKUP_SQL, small_snapshot),
    )
