"""The data dictionary groups each column by itself.  All rows are made up."""

from starmart.plans.quality import data_dictionary


def test_columns_are_counted_one_at_a_time(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (2, "A")], "sale_id long, label string")
    described = data_dictionary({"some": rows, "empty": rows.limit(0)}, ["label"])
    found = sorted(map(tuple, described.collect()))
    assert found == [
        ("empty", "label", 2, "string", True, 0, 0),
        ("empty", "sale_id", 1, "bigint", False, 0, 0),
        ("some", "label", 2, "string", True, 1, 2),
        ("some", "sale_id", 1, "bigint", False, 0, 2),
    ]
    # Counting distinct values of several columns in one pass copies every row once per column.
    assert "Expand" not in described._jdf.queryExecution().optimizedPlan().toString()
