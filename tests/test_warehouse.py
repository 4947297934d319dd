from pathlib import Path

import pytest
from pyspark.sql.functions import col

from postalmanac import PublishConflictError, TableNotFoundError
from tests.support import collect_rows


def ids(df):
    return sorted(value for (value,) in collect_rows(df))


def test_publish_is_atomic_with_snapshot_isolation(spark, warehouse):
    snapshot_df = warehouse.publish("a", spark.range(2))
    with warehouse.publishing() as draft:
        draft.write("a", spark.range(3))
        draft.write("b", spark.range(0))
        assert list(warehouse.current().tables) == ["a"]
        assert ids(warehouse.read("a")) == [0, 1]
    assert (ids(warehouse.read("a")), ids(warehouse.read("b"))) == ([0, 1, 2], [])
    assert ids(snapshot_df) == ids(warehouse.version(1).read("a")) == [0, 1]


def test_failed_draft_is_rolled_back(spark, warehouse):
    warehouse.publish("a", spark.range(2))
    files = set(Path(warehouse.root).rglob("*"))
    with pytest.raises(ZeroDivisionError), warehouse.publishing() as draft:
        draft.write("b", spark.range(3))
        draft.withdraw(["a"])
        raise ZeroDivisionError
    assert set(Path(warehouse.root).rglob("*")) == files
    with pytest.raises(TableNotFoundError):
        warehouse.read("b")


def test_concurrent_publish_rejects_stale_draft(spark, warehouse):
    with pytest.raises(PublishConflictError), warehouse.publishing() as stale_draft:
        stale_draft.write("a", spark.range(5))
        warehouse.publish("a", spark.range(1))
    assert ids(warehouse.read("a")) == [0]


def test_overwrite_and_append_apply_per_partition(spark, warehouse):
    parity = col("id") % 2
    with warehouse.publishing() as first_draft:
        first_draft.append("a", spark.range(4), parity)
    with warehouse.publishing() as second_draft:
        second_draft.replace_parts("a", spark.range(10, 11), parity)
        assert second_draft.folders("a", [1]) == first_draft.folders("a", [1])
        second_draft.append("a", spark.range(20, 22), parity)
    assert ids(warehouse.read("a")) == [1, 3, 10, 20, 21]
    assert ids(warehouse.current().read("a", [0, 7])) == [10, 20]


def test_published_tables_can_be_queried_with_sql(spark, warehouse):
    warehouse.publish("my table", spark.range(3))
    warehouse.current().create_views()
    assert ids(spark.sql("SELECT max(id) FROM `my table`")) == [2]
