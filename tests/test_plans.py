"""Check query plans for column pruning, predicate pushdown and shuffle-free row-wise jobs."""

import re

import pytest

from postalmanac.catalog import JOBS
from tests.support import get_final_plan, settings


@pytest.fixture
def plan_of(spark, data_folders):
    def get_job_plan(job):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_final_plan(JOBS[job](spark, data_folders["small"]))

    return get_job_plan


@pytest.mark.parametrize(
    "job", ["source_localities", "audit_value_rules", "release_ragged_lines"]
)
def test_no_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


def test_source_streets_broadcasts_lookup_tables(plan_of):
    plan = plan_of("source_streets")
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan
    assert "log_no_abrev" not in plan


def test_orphan_audit_reads_only_id_columns(plan_of):
    schemas = re.findall(r"ReadSchema: (\S+)", plan_of("audit_orphans"))
    assert schemas and not any("string" in schema for schema in schemas)


def test_file_name_filter_is_pushed_down_to_archive_scan(plan_of):
    assert "EqualTo(file_name,LOG_FAIXA_CPC.TXT)" in plan_of("release_mailbox_capacity")
