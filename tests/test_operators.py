"""Scalar functions, deduplication, ordering and publishing on small tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import write_tables
from villus.functions.columns import check_distinct_names, merge
from villus.functions.ids import concat_key, drop_last_chars, matches_sample_pattern, strip_assay_suffix, strip_trailing_chars
from villus.plans import otu_matrix, steps
from villus.schemas import TABLES
from villus.session import PAGE_CHECK_CONF
from villus.sources.extracts import read_count_batches, scan_otu_counts
from villus.sources.lab_tables import conform_source, dedupe_by_key, read_source, scan


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


# Sample IDs in these tests are made up to hit the edges of each rule.


def test_strip_assay_suffix_once_and_only_at_the_end(spark):
    df = one_col(spark, ["X-M-M", "X-m", "X-M ", "X-M\n", "X-G", None, "-M"])
    got = [r[0] for r in df.select(strip_assay_suffix(F.col("s"), "M")).collect()]
    assert got == ["X-M", "X-m", "X-M ", "X\n", "X-G", None, ""]


def test_strip_trailing_f(spark):
    df = one_col(spark, ["DG1_T1FF", "AN1C", "FFF", "D_T1f", None])
    got = [r[0] for r in df.select(strip_trailing_chars(F.col("s"))).collect()]
    assert got == ["DG1_T1", "AN1C", "", "D_T1f", None]


def test_drop_last_chars_counts_code_points(spark):
    df = one_col(spark, ["AN1C-M", "ab", "ÄβC-M ", ""])
    got = [r[0] for r in df.select(drop_last_chars(F.col("s"), 3)).collect()]
    assert got == ["AN1", "", "ÄβC", ""]


def test_sample_pattern(spark):
    ids = ["A1C-M", "A1C-X", "A1C-m", "A1C-ctl", "A1C-M ", "A1C-M\n", "a\nA1C-M", "A1-1", None]
    df = one_col(spark, ids)
    got = [r[0] for r in df.where(matches_sample_pattern(F.col("s"))).collect()]
    assert got == ["A1C-M", "A1C-X", "A1C-M\n"]


def test_concat_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("S", "Cecum"), ("S", None), (None, "x"), ("", "")], "a string, b string")
    got = [r[0] for r in df.select(concat_key(F.col("a"), F.col("b"))).collect()]
    assert got == ["S-Cecum", None, None, "-"]


def test_dedupe_keeps_smallest_row_null_first(spark):
    df = spark.createDataFrame(
        [("k", "b", 2), ("k", None, 9), ("k", "a", 1), ("j", "x", None), ("j", "x", None)],
        "key string, s string, n int",
    )
    for parts in (1, 3):
        got = sorted(dedupe_by_key(df.repartition(parts), "key").collect())
        assert got == [("j", "x", None), ("k", None, 9)]


def test_dedupe_leaves_unique_keys_alone(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "key string, n int")
    assert sorted(dedupe_by_key(df, "key").collect()) == sorted(df.collect())


def test_nan_becomes_null_on_scan(spark, scratch):
    # Made-up microbiome rows with NaN diversity values.
    folder = write_tables(spark, scratch, {"microbiome": [
        {"sampleid": "A1C-M", "animalid": "A1", "alphashannon": float("nan"), "alphaobserved": 3.0},
    ]})
    row = scan(spark, folder, "microbiome").collect()[0]
    assert row["AlphaShannon"] is None and row["AlphaObserved"] == 3.0


def test_merge_suffixes_and_null_safe_keys(spark):
    left = spark.createDataFrame([("k", 1, "l"), (None, 2, "n")], "key string, a int, c string")
    right = spark.createDataFrame([("k", 10, "r"), (None, 20, "m")], "key string, b int, c string")
    plain = merge(left, right, on="key")
    assert plain.columns == ["key", "a", "c_x", "b", "c_y"]
    assert plain.collect() == [("k", 1, "l", 10, "r")]
    safe = merge(left, right, on="key", null_safe=True)
    assert sorted(safe.collect(), key=lambda r: r["a"]) == [("k", 1, "l", 10, "r"), (None, 2, "n", 20, "m")]


def test_name_clash_ignoring_case():
    check_distinct_names(["IL-6", "IL6"])
    with pytest.raises(ValueError, match="clash"):
        check_distinct_names(["VillusHeight", "villusheight"])


def test_matrix_is_the_long_form_pivoted_and_filled(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cells = otu_matrix.prod_otu_long(spark, folder).collect()
    labels = sorted({r["SampleID"] for r in cells})
    expected = {}
    for r in cells:
        expected.setdefault(r["OTU"], dict.fromkeys(labels, 0.0))[r["SampleID"]] = r["Value"]
    matrix = {r["OTU"]: r["Samples"] for r in otu_matrix.prod_otu_matrix(spark, folder).collect()}
    assert matrix == expected


def test_sort_matrix_lists_columns_in_order(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = steps.sort_matrix(spark, folder).collect()
    otus = sorted(r["OTU"] for r in rows)
    assert [r["OTU"] for r in sorted(rows, key=lambda r: r["Rank"])] == otus
    labels = sorted({r["SampleID"] for r in otu_matrix.prod_otu_long(spark, folder).collect()})
    assert rows[0]["Columns"] == ["OTU", *labels, "Kingdom", "Phylum", "Class", "Order", "Family",
                                  "Genus", "Species"]


def test_zip_explode_keeps_every_histology_cell(spark, data_dir):
    folder = f"{data_dir}/odd"
    exploded = steps.zip_explode(spark, folder)
    histo = scan(spark, folder, "histo").where(F.col("SampleID").isNotNull())
    assert exploded.columns == ["SampleID", "AnimalID", "SampleLocation", "ResearchNumber", "UniqueKey", "Score", "Value"]
    firsts = {r["SampleID"]: tuple(r)[1:] for r in steps.group_first(spark, folder).collect()}
    assert all(tuple(r)[1:5] == firsts[r["SampleID"]] for r in exploded.collect())
    a = sorted(exploded.select("SampleID", "Score", "Value").collect(), key=str)
    b = sorted(histo.select("SampleID", "Score", "Value").collect(), key=str)
    assert a == b


def test_sample_location_pairs_match_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = steps.pair_sample_locations(spark, folder).collect()
    micro = steps.scope_samples(spark, folder).collect()
    animals = {r["AnimalID"] for r in steps.scope_animals(spark, folder).collect()}
    gene = [r for r in scan(spark, folder, "geneexpression").collect() if r["AnimalID"] in animals]

    def key(sid, loc, letter):
        if sid is None or loc is None:
            return None
        base = sid[:-2] if sid.endswith("-" + letter) else sid
        return f"{base}-{loc}"

    expected = Counter()
    for m in micro:
        for g in gene:
            own = key(m["SampleID"], m["SampleLocation"], "M")
            if own is not None and own == key(g["SampleID"], g["SampleLocation"], "G"):
                expected[(m["RunID"], m["AlphaShannon"], g["UniqueKey"])] += 1
    assert Counter((r["RunID"], r["AlphaShannon"], r["UniqueKey"]) for r in got) == expected


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_count_batches_lose_and_repeat_nothing(spark, data_dir, batch_rows):
    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")
    got = read_count_batches(spark, folder, batch_rows)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, scan_otu_counts(spark, folder).collect()))
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == before


def test_source_tables_with_missing_or_mistyped_columns_fail(spark, data_dir):
    animals = read_source(spark, f"{data_dir}/odd", "animals_prod")
    with pytest.raises(ValueError, match="missing column 'pen'"):
        conform_source(animals.drop("pen"), TABLES["animals_prod"])
    with pytest.raises(ValueError, match="'pen' is bigint, declared int"):
        conform_source(animals.withColumn("pen", F.col("pen").cast("long")), TABLES["animals_prod"])


def test_matrices_have_small_pages_wherever_they_are_written(spark, scratch):
    spark.conf.unset(PAGE_CHECK_CONF)
    cells = spark.range(30_000).select(
        (F.col("id") % 8).cast("string").alias("OTU"), F.format_string("sample %040d", "id").alias("SampleID"), F.lit(1.0).alias("Value")
    )
    otu_matrix.otu_mean_matrix(cells, 0.0).coalesce(1).write.parquet(f"{scratch}/copy")
    jvm = spark.sparkContext._jvm
    (file,) = (jvm.org.apache.hadoop.fs.Path(str(f)) for f in Path(scratch).rglob("*.parquet"))
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(spark.sparkContext._jsc.hadoopConfiguration(), file)
    pages = [reader.readOffsetIndex(c).getPageCount() for c in reader.getRowGroups()[0].getColumns()]
    assert max(pages) >= 5
    reader.close()
