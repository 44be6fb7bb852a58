from collections import Counter

import pytest

from tests.support import assert_rows_equal, collect_rows
from tillroll.operators.rules import cleanse, get_table_rules
from tillroll.plans.quarantine import quarantine_feed
from tillroll.plans.warehouse import FEEDS
from tillroll.queries.data import DataFolder


@pytest.mark.parametrize("feed", FEEDS)
def test_accepted_and_quarantined_rows_reconcile_with_raw_feed(
    spark, warehouse, odd_dir, feed
):
    data = DataFolder(spark, odd_dir)
    raw_df = data.raw(feed)
    accepted, quarantine = quarantine_feed(warehouse, feed, raw_df, data.rules)
    assert_rows_equal(
        accepted.read(),
        collect_rows(cleanse(raw_df, get_table_rules(data.rules, feed), ["row_no"])),
    )

    row_counts = Counter(collect_rows(accepted.read()))
    for *row, dropped_count in collect_rows(
        quarantine.read().select(*raw_df.columns, "dropped")
    ):
        row_counts[tuple(row)] += dropped_count
    assert row_counts == Counter(collect_rows(raw_df))
