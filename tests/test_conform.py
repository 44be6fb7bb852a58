from datetime import date

import pytest

from tests.support import collect_rows
from tillroll.operators.conform import (
    clean_column_names,
    conform,
    evolve_schema,
    own_name,
)

EXPECTED_COLUMNS = {
    "Product ID": "string",
    "Sub-Category": "string",
    "Price per product": "double",
}


def create_single_row_df(spark, values):
    return spark.createDataFrame([tuple(values.values())], list(values))


@pytest.mark.parametrize(
    ("sent", "extra_columns", "row"),
    [
        (
            {"Price per product": "2.5", "Sub-Category": "Pens", "Product ID": "P"},
            [],
            ("P", "Pens", 2.5),
        ),
        (
            {"Shelf": "top", "Product ID": "P", "a.b": "c"},
            ["Shelf", "a.b"],
            ("P", None, None, "top", "c"),
        ),
        ({"Product ID": "P"}, [], ("P", None, None)),
        (
            {"Product ID": "P", "Sub-Categry": "Pens"},
            ["Sub-Categry"],
            ("P", None, None, "Pens"),
        ),
    ],
    ids=["reordered", "extra", "missing", "misspelt"],
)
def test_expected_columns_precede_extra_columns(spark, sent, extra_columns, row):
    evolved_df = evolve_schema(create_single_row_df(spark, sent), EXPECTED_COLUMNS)
    assert evolved_df.dtypes == [
        *EXPECTED_COLUMNS.items(),
        *((name, "string") for name in extra_columns),
    ]
    assert collect_rows(evolved_df) == [row]


def test_extra_columns_can_be_nulled_or_dropped(spark):
    source_df = create_single_row_df(spark, {"Product ID": "P", "Shelf No": 4})
    nulled_df = conform(source_df, EXPECTED_COLUMNS, "null")
    assert nulled_df.dtypes[-1] == ("Shelf_No", "bigint") and collect_rows(
        nulled_df
    ) == [("P", None, None, None)]
    assert conform(source_df, EXPECTED_COLUMNS, "drop").columns == [
        "Product_ID",
        "Sub_Category",
        "Price_per_product",
    ]
    with pytest.raises(ValueError, match="extra columns"):
        conform(source_df, EXPECTED_COLUMNS, "ignore")


def test_failed_casts_return_null(spark):
    source_df = create_single_row_df(
        spark,
        {"a": "4,20", "b": "2.0", "c": "-1e2", "d": "21/8/2022", "e": 7, "f": 2**40},
    )
    types = {
        "a": "double",
        "b": "bigint",
        "c": "double",
        "d": "date",
        "e": "string",
        "f": "int",
    }
    assert collect_rows(evolve_schema(source_df, types)) == [
        (None, None, -100.0, date(2022, 8, 21), "7", None)
    ]


def test_clean_column_names_replaces_spaces_and_hyphens(spark):
    assert clean_column_names(
        create_single_row_df(spark, {"Pack Size-Units": 1, "ok": 2})
    ).columns == ["Pack_Size_Units", "ok"]


def test_column_name_collisions_raise_unless_renaming_is_enabled(spark):
    source_df = create_single_row_df(spark, {"Sub Category": "b", "Sub-Category": "a"})
    with pytest.raises(ValueError, match="collide"):
        clean_column_names(source_df)
    assert collect_rows(conform(source_df, EXPECTED_COLUMNS, collisions="rename")) == [
        (None, "a", None, "b")
    ]


def test_names_that_differ_only_in_case_are_separate_columns(spark):
    conformed_df = conform(
        create_single_row_df(
            spark, {"sub category": "b", "Sub-Category": "a", "SUB-CATEGORY": "c"}
        ),
        EXPECTED_COLUMNS,
    )
    assert collect_rows(conformed_df) == [(None, "a", None, "b", "c")]
    assert [own_name(field) for field in conformed_df.schema[3:]] == [
        "sub_category",
        "SUB_CATEGORY",
    ]
    assert len({name.lower() for name in conformed_df.columns}) == 5
