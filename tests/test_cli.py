"""Tests for the command-line interface."""

import json

import pytest

from tests.samples import HEADER
from txrisk import cli


def test_jobs_are_exposed_as_unique_subcommands_with_validated_options():
    jobs = [job for module in cli.MODULES for job in cli.list_jobs(module)]
    assert len({job.__name__ for job in jobs}) == len(jobs) > 60
    parser = cli.build_parser()
    assert "feature_drift" in parser.format_help()
    args = parser.parse_args(
        "stream_daily_psi --data-dir d --files-per-batch 2".split()
    )
    assert (args.data_dir, args.files_per_batch, args.every) == ("d", 2, None)
    with pytest.raises(SystemExit):
        parser.parse_args("train --rows r --tracking-dir t --model forest".split())
