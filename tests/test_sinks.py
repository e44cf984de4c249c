"""Reports read back from every format exactly as written."""

from __future__ import annotations

import pytest

from clicktrail.plans.sinks import write_report


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_round_trip_keeps_text_byte_for_byte(spark, tmp_path, fmt):
    # Made-up category texts with the characters that formats tend to change.
    texts = [" 7", "7 ", '"q"', "a,b", "line\nbreak", "", None, "Ωé́", "\t", "null"]
    rows = [(i + 1, t, i * 10, i, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "rank bigint, category_id string, click_count bigint, order_count bigint, pay_count bigint")
    path = str(tmp_path / fmt)
    back = write_report(df, path, fmt)
    assert sorted(back.collect(), key=lambda r: r["rank"]) == sorted(df.collect(), key=lambda r: r["rank"])
    assert back.schema == df.schema or [f.dataType for f in back.schema] == [f.dataType for f in df.schema]


def test_writing_again_replaces_the_folder(spark, tmp_path):
    path = str(tmp_path / "report")
    first = spark.createDataFrame([(1, "a")], "rank bigint, category_id string")
    second = spark.createDataFrame([(1, "b"), (2, "c")], "rank bigint, category_id string")
    write_report(first, path)
    back = write_report(second, path)
    assert sorted(r["category_id"] for r in back.collect()) == ["b", "c"]


def test_unknown_format_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        write_report(spark.range(1), str(tmp_path / "x"), "xml")
