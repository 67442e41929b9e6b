"""Publishing the bank by year."""

from __future__ import annotations

import os
import tempfile

import pytest

from examforge.plans import checks, reports
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_matches_sql_and_files(spark, folder):
    root = tables(folder)
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "run")
    published = reports.export_bank_by_year(spark, root, out)
    assert_same_rows(published, checks.statement("export_bank_by_year"), root)
    from examforge.sources.tables import read_published_bank
    written = read_published_bank(spark, os.path.join(out, "bank"))
    cols = published.columns
    assert spark_rows(written.select(*cols), cols) == spark_rows(published, cols)
    assert all(d.startswith("academic_year=") for d in os.listdir(os.path.join(out, "bank")) if not d.startswith(("_", ".")))
