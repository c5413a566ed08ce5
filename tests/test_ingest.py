"""Ingest jobs: written outputs, CSV export, and incremental merges that stop and resume."""

from __future__ import annotations

import datetime as dt
import glob
import os

from frames import assert_same, duck
from rosterlake.operators.roster import first_line_per_employee
from rosterlake.plans import incremental, roster
from rosterlake.plans.reference_sql import reference_sql
from rosterlake.session import output_root


def test_roster_export_has_byte_order_mark(spark, tiny_dir):
    written = roster.roster_ingest(spark, tiny_dir)
    assert written.count() > 0
    exports = sorted(glob.glob(os.path.join(output_root(spark), "exports", "roster", "version=*")))
    parts = glob.glob(os.path.join(exports[-1], "part-*.csv"))
    with open(parts[0], "rb") as fh:
        head = fh.read(64)
    assert head.startswith(chr(0xFEFF).encode("utf-8") + b"employee_id,first_name")


def test_roster_of_raw_export_files(spark, tiny_dir, tmp_path):
    written = roster.roster_ingest(spark, tiny_dir, str(tmp_path), source="raw_exports")
    assert_same(written, roster.roster_from_exports(spark, tiny_dir).toPandas())
    assert glob.glob(str(tmp_path / "exports" / "roster" / "version=*" / "part-*.csv"))


def test_incremental_merge_in_reverse_arrival_order(spark, odd_dir, tmp_path):
    out = str(tmp_path / "state")
    cutoffs = incremental.default_cutoffs(spark, odd_dir)
    # One run per cut-off taken latest first: the first run merges everything at once.
    for cutoff in reversed(cutoffs):
        incremental.merge_run(spark, odd_dir, cutoff, output_dir=out)
    assert_same(incremental.stored_roster(spark, odd_dir, output_dir=out),
                duck(odd_dir).execute(reference_sql("roster_ingest")).df())
