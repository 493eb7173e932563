import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.quality import layout
from tallyhouse.quality.bounds import between
from tests.support import assert_rows

CASES = {
    "present": (
        lambda: layout.has_columns(["ID", "age"]),
        [("missing", "AGE", "2", None)],
    ),
    "absent": (
        lambda: layout.lacks_columns(["name", "age"]),
        [("forbidden", "NAME", None, "2")],
    ),
    "nothing else": (
        lambda: layout.has_only_columns(["id"]),
        [("unexpected", "NAME", None, "2")],
    ),
    "same set": (lambda: layout.has_exact_columns(["name", "id"]), []),
    "same order": (
        lambda: layout.has_exact_columns(["name", "id"], ordered=True),
        [("moved", "NAME", "1", "2"), ("moved", "ID", "2", "1")],
    ),
    "at its place": (lambda: layout.has_column_at("name", 2), []),
    "elsewhere": (
        lambda: layout.has_column_at("name", 1),
        [("moved", "NAME", "1", "2")],
    ),
    "count": (lambda: layout.has_column_count(3), [("count", None, "3", "2")]),
    "count range": (
        lambda: layout.has_column_count(between(0, 1)),
        [("count", None, "0 to 1", "2")],
    ),
    "right type": (lambda: layout.has_type_in("id", ["bigint", "INT"]), []),
    "wrong type": (
        lambda: layout.has_type_in("name", ["date"]),
        [("type", "NAME", "date", "string")],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_rule_reports_schema_violations(frame, case):
    make_rule, expected = CASES[case]
    assert_rows(
        layout.layout_faults(frame("id int, Name string", []), [make_rule()]), expected
    )


def test_detects_schema_drift_per_file_from_parquet_footers(spark, tmp_path):
    partition_dir = tmp_path / "kind=a b%3A"
    partition_dir.mkdir()
    pq.write_table(pa.table({"id": [1]}), tmp_path / "good.parquet")
    pq.write_table(pa.table({"id": ["1"]}), partition_dir / "bad.parquet")
    layouts_df = layout.read_parquet_layouts(spark, str(tmp_path))
    assert_rows(
        layout.find_layout_violations(layouts_df, layout.has_type_in("id", ["bigint"])),
        [(f"file:{partition_dir}/bad.parquet", "type", "ID", "bigint", "string")],
    )
