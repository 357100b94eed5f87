"""Test the command-line interface."""

import pytest

from tallydock.cli import build_parser, main
from tallydock.jobs import JOBS_BY_NAME
from tests.support import rows_of


@pytest.mark.parametrize(
    ("options", "every"),
    [([], None), (["--every"], "15 minutes"), (["--every", "1 hour"], "1 hour")],
)
def test_stream_has_no_trigger_interval_unless_requested(options, every):
    argv = ["scheduled_kpi_refresh", "--source", "in", "--warehouse", "out", *options]
    assert build_parser().parse_args(argv).every == every


def test_missing_warehouse_exits_with_error(spark, warehouse):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["sql", "--warehouse", warehouse, "SELECT * FROM v_kpi_vs_target"])


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS_BY_NAME)
