"""Test that incremental updates join and compare only the rows a batch could have changed."""

from storelake.plans import filing
from storelake.plans.incremental import update_fact_table
from tests.support import assert_rows_equal
from tests.test_updates import deliver, read_facts, make_record


def test_unaffected_stores_are_not_joined_and_new_orders_are_not_compared(
    lake, monkeypatch
):
    captured_order_ids = {}

    def capture_input_orders(func_name):
        original = getattr(filing, func_name)

        def spy(left_df, right_df, *args):
            captured_order_ids[func_name] = sorted(
                row.orderid for row in right_df.collect()
            )
            return original(left_df, right_df, *args)

        monkeypatch.setattr(filing, func_name, spy)

    other_store_reading = make_record("elsewhere", "02-01") | {"storeid": "8"}
    deliver(
        lake,
        0,
        [make_record("old", "02-01")],
        [make_record("here", "02-01"), other_store_reading],
    )
    update_fact_table(lake)
    capture_input_orders("differences")
    capture_input_orders("matched_rows")
    deliver(
        lake, 1, [make_record("old", "02-01", "A"), make_record("new", "02-01")], []
    )
    update_fact_table(lake)
    assert captured_order_ids == {"differences": ["old"], "matched_rows": ["here"]}
    assert_rows_equal(read_facts(lake), [("old", "A", "02-01"), ("new", "M", "02-01")])


def test_late_sale_ignores_reading_superseded_by_duplicate_from_another_store(lake):
    deliver(lake, 0, [make_record("early", "02-01")], [make_record("r", "02-01")])
    update_fact_table(lake)
    deliver(lake, 1, [], [make_record("r", "02-01", "A") | {"storeid": "8"}])
    update_fact_table(lake)
    deliver(
        lake,
        2,
        [
            make_record("late", "02-01"),
            make_record("there", "02-01") | {"storeid": "8"},
        ],
        [],
    )
    update_fact_table(lake)
    assert_rows_equal(read_facts(lake), [("there", "M", "02-01")])
