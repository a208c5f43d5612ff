"""Test the side effects and idempotency of imports, staging loads and exports."""

import gzip
import os
import re

import pytest
from pyspark.sql import functions as F

from lacuna.plans.ingest.saved_files import export_noise_removal, snapshot_export_files
from lacuna.plans.ingest.staging import (
    load_staging_tables,
    staged_entity_profiles,
    term_rollup_export,
)
from lacuna.plans.ingest.terms import (
    english_term_scan,
    term_partition_recovery,
    term_table_import,
)
from lacuna.sources.relational import JdbcTable, scan_in_ranges
from lacuna.sources.schemas import TERMS
from lacuna.sources.tables import read_terms
from lacuna.workspace import materialize
from tests.awkward import TEXTS
from tests.builders import Tables
from tests.comparison import assert_rows_equal, get_physical_plan, read_output_lines


@pytest.fixture(scope="module")
def database(spark, awkward_dir) -> JdbcTable:
    """Load complete and ID-only term rows into embedded Derby, which runs in the test JVM and opens no port."""
    url = "jdbc:derby:memory:terms"
    terms_df = read_terms(spark, awkward_dir).replace(float("nan"), 0.0)
    column_types = ", ".join(
        f"{name} VARCHAR(100)" for name, dtype in terms_df.dtypes if dtype == "string"
    )
    renamed_df = terms_df.toDF(*map(str.upper, terms_df.columns))
    renamed_df.dropna().write.option("createTableColumnTypes", column_types).jdbc(
        f"{url};create=true", "terms"
    )
    renamed_df.subtract(renamed_df.dropna()).select("TERM_ROW_ID").write.jdbc(
        url, "terms", mode="append"
    )
    return JdbcTable(url, "terms")


def test_import_overwrites_previous_and_partial_output(
    spark, sample_dir, awkward_dir, tmp_path
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not part of the import")
    term_table_import(spark, sample_dir, output_dir=str(tmp_path))
    # Simulate partial output from an interrupted import.
    (tmp_path / "imported_terms" / "part-99999.avro").write_bytes(b"cut off")

    imported_df = term_table_import(spark, awkward_dir, output_dir=str(tmp_path))

    assert_rows_equal(imported_df, read_terms(spark, awkward_dir))
    assert [
        path.read_bytes()[:3] for path in (tmp_path / "imported_terms").glob("part-*")
    ] == [b"Obj"] * 4
    assert unrelated_file.exists()
    table = spark.catalog.getTable("imported_terms")
    assert table.tableType == "EXTERNAL" and table.description
    assert all(
        column.description for column in spark.catalog.listColumns("imported_terms")
    )


def test_jdbc_import_reads_four_partitions(spark, database):
    assert (
        database.read_in_ranges(spark, TERMS, "term_row_id", 4).rdd.getNumPartitions()
        == 4
    )
    imported_df = term_table_import(spark, "unused", source=database)
    assert 100 < imported_df.dropna().count() < imported_df.count()
    assert_rows_equal(imported_df, spark.read.jdbc(database.url, database.table))


def test_file_and_jdbc_range_partitions_are_balanced_despite_id_gaps(spark):
    id_offset = (
        F.when(F.col("id") > 1_900, 10**12).when(F.col("id") > 90, 10**6).otherwise(0)
    )
    sparse_ids_df = spark.range(0, 2_000, 1, 1).select(
        (F.col("id") + id_offset).alias("ID")
    )
    url = "jdbc:derby:memory:gapped"
    sparse_ids_df.write.jdbc(f"{url};create=true", "gapped")
    jdbc_df = JdbcTable(url, "gapped").read_in_ranges(
        spark, sparse_ids_df.schema, "ID", 4
    )
    for df in (scan_in_ranges(materialize(sparse_ids_df), "ID", 4), jdbc_df):
        partition_sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert partition_sizes == pytest.approx([500] * 4, abs=25)


def test_jdbc_scan_pushes_down_filters_and_prunes_columns(spark, database):
    scan_df = english_term_scan(spark, "unused", source=database)
    plan = get_physical_plan(scan_df)
    assert "*EqualTo(TERM_LANGUAGE,en)" in plan and "TERM_WEIGHT" not in plan
    expected = [
        (row.TERM_ENTITY_ID, row.TERM_TYPE, row.TERM_TEXT)
        for row in spark.read.jdbc(database.url, database.table).collect()
        if (row.TERM_LANGUAGE, row.TERM_ENTITY_TYPE) == ("en", "item")
        and row.TERM_TYPE != "note"
    ]
    assert_rows_equal(scan_df, expected)


def test_recovers_partitions_from_language_directories(spark, tmp_path):
    tables = Tables()
    for entity, language in [
        ("Q1", "en"),
        ("Q1", "en"),
        ("Q1", "EN"),
        ("Q2", ""),
        (None, None),
    ]:
        tables.term(entity, "label", "otter", language)
    data_dir = tables.write(tmp_path / "data")
    for _ in range(2):
        counts_df = term_partition_recovery(spark, data_dir, output_dir=str(tmp_path))
        assert_rows_equal(counts_df, [("en", 2, 1), ("EN", 1, 1), (None, 2, 1)])
    assert (tmp_path / "terms_by_language" / "term_language=en").is_dir()
    assert spark.sql("SHOW PARTITIONS terms_by_language").count() == 3


def test_term_scan_prunes_language_partitions(spark, sample_dir, tmp_path):
    term_partition_recovery(
        spark, sample_dir, output_dir=os.path.relpath(tmp_path)
    ).collect()
    (tmp_path / "entity_terms.parquet").symlink_to(tmp_path / "terms_by_language")
    scan_df = english_term_scan(spark, str(tmp_path))
    assert re.search(
        r"PartitionFilters: .*term_language#\d+ = en", get_physical_plan(scan_df)
    )
    assert_rows_equal(scan_df, english_term_scan(spark, sample_dir))
    assert (
        spark.table("terms_by_language").count()
        == read_terms(spark, sample_dir).count()
    )


def test_staging_load_skips_all_header_rows_and_is_idempotent(spark, tmp_path):
    aliases_path = tmp_path / "aliases.tsv"
    names_path = tmp_path / "names.tsv"
    aliases_path.write_text(
        'entity\talias\nQ1\tNA\nQ1\tNA\nentity\talias\n\t" a\tb "\n'
    )
    names_path.write_text("Q2\t\n")
    for _ in range(2):
        loaded_df = load_staging_tables(
            spark, str(aliases_path), str(names_path), output_dir=str(tmp_path / "out")
        )
        assert_rows_equal(
            loaded_df,
            [("aliases", "Q1", "NA")] * 2
            + [("aliases", None, " a\tb "), ("common_names", "Q2", None)],
        )
    assert all(
        column.description
        for column in spark.catalog.listColumns("staging_common_names")
    )


def test_staging_load_preserves_edge_case_strings(spark, tmp_path):
    quoted_fields = ['"' + (text or "").replace('"', '""') + '"' for text in TEXTS]
    input_path = tmp_path / "delivery.tsv"
    input_path.write_text("".join(f"Q1\t{field}\n" for field in quoted_fields), "utf-8")
    loaded_df = load_staging_tables(spark, str(input_path), str(input_path))
    assert_rows_equal(
        loaded_df,
        [
            (table, "Q1", text or None)
            for table in ("aliases", "common_names")
            for text in TEXTS
        ],
    )


def test_profiles_from_gzipped_export_use_only_well_formed_data_lines(spark, tmp_path):
    # Synthetic export that deliberately includes lines with too few or too many fields.
    lines = [
        "entity\tterm_type\tterm_texts\taliases\ttcns",
        'Q1\tlabel\t"b, a\tNULL\totter, otter',
        *["Q1\tdescription\tone, whole\tNA\t"] * 2,
        "Q1\tdescription\tsecond\t\t",
        "Q2\tNULL\t\t x \tNA",
        "Q3\tlabel\tWARN: slow\t\t",
        "Q4\tlabel",
        "Q5\tlabel\ta\tb\tc\td",
        "NA\tlabel\tnobody\t\t",
        "",
    ]
    (tmp_path / "capture.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    assert_rows_equal(
        snapshot_export_files(spark, str(tmp_path / "capture.gz")),
        [
            ("Q1", "one, whole", ['"b', "a"], [], [], ["otter"]),
            ("Q2", None, [], [], [" x "], []),
        ],
    )


def test_text_export_round_trip_loses_values_preserved_by_staged_profiles(
    spark, tmp_path
):
    tables = Tables()
    tables.term("Q1", "label", "Lutra")
    tables.term("Q1", "description", "genus, of mammals")
    tables.add("staged_aliases", "Q1", "Lutra, 1762")
    tables.add("staged_aliases", "entity", "alias")
    tables.add("staged_common_names", "Q2", "NA")
    data_dir = tables.write(tmp_path / "data")

    assert_rows_equal(
        term_rollup_export(spark, data_dir, output_dir=str(tmp_path)),
        [
            ("Q1", "label", "Lutra", "Lutra, 1762", None),
            ("Q1", "description", "genus, of mammals", "Lutra, 1762", None),
            ("Q2", None, "", None, "NA"),
        ],
    )
    assert_rows_equal(
        snapshot_export_files(spark, str(tmp_path / "term_rollup")),
        [
            ("Q1", "genus, of mammals", ["Lutra"], [], ["1762", "Lutra"], []),
            ("Q2", None, [], [], [], []),
        ],
    )
    assert_rows_equal(
        staged_entity_profiles(spark, data_dir),
        [
            ("Q1", "genus, of mammals", ["Lutra"], [], ["Lutra, 1762"], []),
            ("Q2", None, [], [], [], ["NA"]),
        ],
    )


def test_clean_export_is_gzipped_and_preserves_line_order(
    spark, awkward_dir, tmp_path, as_if_large
):
    clean_rows = export_noise_removal(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).collect()
    assert len(list((tmp_path / "clean_export").glob("part-*.gz"))) > 1
    assert read_output_lines(tmp_path / "clean_export") == [
        text for _, text in sorted(clean_rows)
    ]
