"""The OTU long form against a plain-Python statement of its rules, on random tables."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import write_tables
from villus.plans import otu_matrix

# Made-up sample IDs: well-formed farm IDs plus every awkward variant.
SAMPLE_IDS = [
    "AN1C-M", "AN1C-X", "AN1I-M", "AN2C-M", "AN2C-m", "AN2C-ctl", "AN1C-M ", "AN1C-M\n",
    "AN9C-M", "ÄN3C-M", "C-M", "-M", "AN1C-MM", "MOCK1Z-M", "an1c-M",
]
OTUS = ["OTU1", "OTU2", "OTU3", None, "OTU9"]
VALUES = [1.0, 2.0, 5.0, 10.0, None, math.nan]
PATTERN = re.compile(r".*[A-Z]-[A-Z]")


def expected_long(counts, animals, known):
    sums: dict[tuple, list[float]] = {}
    for sid, otu, value in counts:
        if sid is None or otu not in known or not PATTERN.fullmatch(sid):
            continue
        if sid[:-3] == "" or sid[:-3] not in animals or value is None or math.isnan(value):
            continue
        sums.setdefault((otu, sid[:-2]), []).append(value)
    return {k: sum(v) / len(v) for k, v in sums.items()}


rows = st.lists(
    st.tuples(st.sampled_from(SAMPLE_IDS), st.sampled_from(OTUS), st.sampled_from(VALUES)),
    min_size=1, max_size=40,
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(counts=rows)
def test_long_form_matches_rules(spark, tmp_path_factory, counts):
    folder = str(tmp_path_factory.mktemp("otu"))
    animals = {"AN1": "K1", "AN2": "K1", "ÄN3": "K1", "AN9": "K2", "": "K1"}
    write_tables(spark, folder, {
        "kits_prod": [{"kitid": "K1", "projectid": "P1"}, {"kitid": "K2", "projectid": "P2"}],
        "animals_prod": [{"animalid": a, "kitid": k} for a, k in animals.items()],
        "taxonomy": [{"otu": o} for o in ("OTU1", "OTU2", "OTU3")],
        "otucount": [
            {"sampleid": s, "otu": o, "value": v, "uniquekey": f"u{i}"} for i, (s, o, v) in enumerate(counts)
        ],
    })
    scoped = {a for a, k in animals.items() if k == "K1"}
    expected = expected_long(counts, scoped, {"OTU1", "OTU2", "OTU3"})
    got = {(r["OTU"], r["SampleID"]): r["Value"] for r in otu_matrix.prod_otu_long(spark, folder, ["P1"]).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(got[k], v)
    matrix = {r["OTU"]: r["Samples"] for r in otu_matrix.prod_otu_matrix(spark, folder, ["P1"]).collect()}
    labels = sorted({label for _, label in expected})
    assert matrix == {
        otu: {label: expected.get((otu, label), 0.0) for label in labels}
        for otu in {otu for otu, _ in expected}
    }
