"""Tests that load withdrawal does not recompute expensive transformations."""

from storelake.plans.withdrawal import bad_load_withdrawal
from tests.support import capture_write_plans


def test_message_backlog_is_decoded_once(spark, empty_dir):
    with capture_write_plans() as plans:
        bad_load_withdrawal(spark, empty_dir)
    assert sum("from_json" in plan for plan in plans) == 1
