"""Command-line arguments and deduplication against a brute-force version."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from villus.__main__ import parse_args
from villus.sources.lab_tables import dedupe_by_key


def test_cli_requires_a_known_type():
    args = parse_args(["--tables", "t", "--project_id", "PRJ1", "--type", "pets"])
    assert (args.tables, args.project_id, args.type, args.otu) == ("t", "PRJ1", "pets", False)
    assert parse_args(["--tables", "t", "--project_id", "P", "--type", "prod", "--otu"]).otu
    with pytest.raises(SystemExit):
        parse_args(["--tables", "t", "--project_id", "P", "--type", "cattle"])
    with pytest.raises(SystemExit):
        parse_args(["--tables", "t", "--type", "prod"])


def smallest(rows):
    """Per key, the row whose other fields are smallest, null first."""
    best = {}
    for row in rows:
        sort_key = tuple((v is not None, v if v is not None else "") for v in row[1:])
        if row[0] not in best or sort_key < best[row[0]][0]:
            best[row[0]] = (sort_key, row)
    return sorted(r for _, r in best.values())


text = st.one_of(st.none(), st.sampled_from(["", "a", "B", "b ", "Ä", "é"]))
number = st.one_of(st.none(), st.integers(-3, 3))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), text, number, text), min_size=1, max_size=30))
def test_dedupe_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "key string, s string, n int, t string").repartition(3)
    got = sorted(tuple(r) for r in dedupe_by_key(df, "key").collect())
    assert got == smallest(rows)
