import random
from itertools import groupby

import pytest

from filmstrata.operators.runs import collapse_runs
from tests.compare import rows_of
from tests.rows import make_df


def compute_expected_runs(rows):
    for key, key_rows in groupby(
        sorted(row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        starts = [(run[0][1],) for run in runs]
        for run_number, (run, start, next_start) in enumerate(
            zip(runs, starts, [*starts[1:], None]), 1
        ):
            yield key, run_number, len(run), start, next_start


@pytest.mark.parametrize("slices", [1, 5, 40])
@pytest.mark.parametrize("chance_of_change", [0.0, 0.02, 0.5, 1.0])
def test_collapse_runs_is_independent_of_hot_key_partitioning(
    spark, slices, chance_of_change
):
    rng = random.Random(slices)
    rows, value = [], "a"
    for position in range(400):
        if rng.random() < chance_of_change:
            value = rng.choice(["a", "b", None])
        rows.append(
            (rng.choice([5, 5, 5, 6, None, rng.randrange(20)]), position, value)
        )

    df = make_df(spark, rows, "key int, place int, value string")
    runs_df = collapse_runs(
        df, "key", ["place"], "value", carry=["place"], slices=slices
    )

    assert rows_of(runs_df) == list(compute_expected_runs(rows))
