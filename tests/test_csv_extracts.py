"""CSV extracts hold the same rows as the Parquet ones, and a build replaces the one before it."""

from __future__ import annotations

# The customers below are made up for the test.

import os
import tempfile

from conftest import rows, sources, ts
from lendlake.sources.raw import read_source


def test_awkward_text_survives_csv(spark):
    names = ['a, b', 'the "third"', '"', "two\nlines", "carriage\r\nreturn", "  blanks ", "Zoë", "", None, "back\\slash\\", "007", "null"]
    people = [dict(id=f"IND{i:02}", name=n, email=n, is_borrower=i % 2 == 0, created_at=ts("2026-01-01 10:00:00.123456"),
                   updated_at=ts("2026-01-01")) for i, n in enumerate(names)]
    loans = [dict(loan_id="L1", nominal_request=x, tenor=3) for x in (0.1, 12345678.9, 1e-7, None)]
    given = sources(spark, individual=people, loan=loans)
    folder = tempfile.mkdtemp(prefix="lendlake-tests-")
    for name in ("individual", "loan"):
        path = os.path.join(folder, f"{name}.csv")
        given[name].selectExpr(*(f"cast({c} as string) {c}" for c in given[name].columns)).write.options(
            header=True, escape='"', nullValue="", emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(path)
        assert rows(read_source(spark, path, name, "csv")) == rows(given[name])
