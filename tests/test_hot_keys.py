"""Hot keys are split, and repeated keys do not multiply where the result does not."""

import pytest

from postalmanac.catalog import JOBS
from postalmanac.layouts import SOURCE_TABLES
from postalmanac.operators.relational import repeat_rows, skew_join
from postalmanac.plans.addresses.sections import count_matching_codes
from postalmanac.plans.audits.numbering import range_overlaps, section_overlaps
from postalmanac.plans.directory.reports import source_counts
from postalmanac.statements import load_statement
from tests.support import (
    query_duckdb,
    collect_row_counts,
    get_final_plan,
    collect_rows,
    settings,
    table,
)

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}

# The square of this is far more pairs than a test could wait for.
HOT_KEY_ROW_COUNT = 60_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_hot_key_is_split_between_two_aggregations_on_it(spark, how):
    ids = spark.range(HOT_KEY_ROW_COUNT, numPartitions=8)
    rows = ids.selectExpr("if(id % 2 = 0, 0, id) AS key", "hash(id) AS v")
    counts = (
        spark.range(HOT_KEY_ROW_COUNT)
        .selectExpr("id % 1000 AS key")
        .groupBy("key")
        .count()
    )
    joined = skew_join(rows, counts.filter("count > 1"), "key", how)
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_final_plan(joined.groupBy("key").sum("v"))


def test_copies_of_one_row_are_made_by_several_tasks(spark):
    copies = repeat_rows(spark.range(3).selectExpr("id", "id * 250001 AS n"), "n")
    assert sorted(collect_rows(copies.groupBy("id").count())) == [
        (1, 250_001),
        (2, 500_002),
    ]
    assert copies.selectExpr("id", "spark_partition_id()").distinct().count() > 4


def test_a_locality_on_many_rows_is_counted_without_making_the_combinations(spark):
    street = {"loc_nu": 1, "bai_nu_ini": 1, "ufe_sg": "PA"}
    rows = {
        "log_localidade": [
            {"loc_nu": 1, "loc_no": f"Vila {n}", "mun_nu": n}
            for n in range(HOT_KEY_ROW_COUNT)
        ],
        "log_bairro": [{"bai_nu": 1, "bai_no": "Centro"}] * 1000,
        "log_logradouro": [
            street | {"log_nu": n, "cep": str(n)} for n in range(HOT_KEY_ROW_COUNT)
        ],
    }
    tables = {name: table(spark, name, rows.get(name, [])) for name in SOURCE_TABLES}
    n_candidates = HOT_KEY_ROW_COUNT * HOT_KEY_ROW_COUNT * 1000
    assert ("total", n_candidates, HOT_KEY_ROW_COUNT, 0, n_candidates) in collect_rows(
        source_counts(tables)
    )


def test_the_ranges_of_one_municipality_do_not_meet_each_other(spark):
    rows = [(1, f"{n:08d}", "00099999", "T") for n in range(HOT_KEY_ROW_COUNT)]
    rows.append((2, "00000002", "00000002", "T"))
    found = range_overlaps(table(spark, "log_faixa_localidade", rows))
    assert collect_rows(found) == [(1, 2, "00000002", "00000002", 1)]


def test_the_sections_of_one_id_do_not_meet_each_other(spark):
    streets = [
        {"log_nu": log_nu, "loc_nu": 1, "log_no": "Direita"} for log_nu in (1, 2)
    ]
    sections = [(1, str(n), "199999", "I") for n in range(HOT_KEY_ROW_COUNT)] + [
        (2, "40", None, None)
    ]
    found = section_overlaps(
        table(spark, "log_logradouro", streets), table(spark, "log_num_sec", sections)
    )
    assert collect_rows(found) == [(1, 2, 41)]


def test_the_questions_about_one_street_do_not_meet_all_its_sections(spark):
    street = spark.range(HOT_KEY_ROW_COUNT).selectExpr(
        "id AS log_nu",
        "'long' AS street_key",
        "if(id % 2 = 0, 'north', NULL) AS bairro",
        "lpad(id, 8, '0') AS cep",
        "id * 10 + 3 AS number",
    )
    # Each section reaches halfway into the next.
    sections = [
        (n, str(10 * n), str(10 * n + 15), "A") for n in range(HOT_KEY_ROW_COUNT)
    ]
    found = count_matching_codes(
        street, ["number"], street, table(spark, "log_num_sec", sections)
    )
    assert sorted(collect_rows(found)) == [
        (10 * n + 3, 1 + n % 2, f"{n - n % 2:08d}") for n in range(HOT_KEY_ROW_COUNT)
    ]


@pytest.mark.parametrize(
    "job, limit",
    [
        ("unified_directory", "plans.directory.build._SMALL_INPUT_BYTES"),
        ("release_diff", "plans.directory.build._SMALL_INPUT_BYTES"),
        ("address_to_code", "plans.addresses.sections._MOST_SECTIONS_TRIED"),
        ("address_correct_street", "operators.similarity._FEW_NAMES"),
        (
            "audit_codes_outside_ranges",
            "plans.audits.numbering._MOST_POOLS_PER_LOCALITY",
        ),
    ],
)
def test_the_way_for_large_groups_is_exact_too(
    spark, data_folders, monkeypatch, job, limit
):
    monkeypatch.setattr(f"postalmanac.{limit}", 2)
    folder = data_folders["dirty"]
    assert collect_row_counts(JOBS[job](spark, folder)) == collect_row_counts(
        query_duckdb(folder, load_statement(job))
    )
