"""Payouts matched with loan status as both arrive in pieces, out of order, with repeats and a restart."""

from __future__ import annotations

# All loans and payouts below are made up for the tests.

import pytest
from conftest import rows, sources, ts

from lendlake.streaming.payouts import read_payout_issues, start_payout_stream


def _move(loan, at, status="5"):
    return dict(id=f"{loan}-{status}-{at}", loan_id=loan, movement_id=status, created_at=ts(at), updated_at=ts(at))


def _payout(loan, at):
    return dict(id=f"{loan}-{at}", loan_id=loan, bank_id="B", disbursement_method="x", status="failed", created_at=ts(at), updated_at=ts(at))


@pytest.fixture
def streams(spark, tmp_path):
    """Function that appends rows to the two inputs and runs the stream to their end."""
    paths = {n: str(tmp_path / n) for n in ("loan_movement", "disbursement")}

    def arrive(moves=(), payouts=(), checkpoint="checkpoint", files=None, ended=False):
        for name, df in sources(spark, loan_movement=moves, disbursement=payouts).items():
            if name in paths:
                df.coalesce(1).write.mode("append").parquet(paths[name])
        places = (*paths.values(), str(tmp_path / "store"), str(tmp_path / checkpoint))
        start_payout_stream(spark, *places, files_per_batch=files, buckets=2).awaitTermination()
        return rows(read_payout_issues(spark, str(tmp_path / "store"), ended), "loan_id", "issue", "disbursed_at", "first_payout_at")

    return arrive


def test_exactly_a_day_apart_still_matches(streams):
    at = "2026-03-05 10:00:00"
    found = streams(
        [_move(x, at) for x in ("before", "after", "far")],
        [_payout("before", "2026-03-04 10:00:00"), _payout("after", "2026-03-06 10:00:00"), _payout("far", "2026-03-06 10:00:01")], ended=True,
    )
    assert found == [("far", "missing_payout", ts(at), ts("2026-03-06 10:00:01"))]


def test_findings_wait_a_day_and_late_records_withdraw_them(streams):
    first, last = "2026-03-01 00:00:00", "2026-03-02 00:00:00"
    assert streams([_move("a", first), _move("x", last, "1")], [_payout("b", first), _payout("y", last)]) == []
    later = "2026-03-02 00:00:01"
    a, b = ("a", "missing_payout", ts(first), None), ("b", "missing_status", None, ts(first))
    assert streams([_move("x", later, "1")], []) == []  # the payouts have not come as far
    assert streams([], [_payout("y", later)]) == [a, b]
    assert streams([_move("b", "2026-03-01 12:00:00")] * 2, []) == [a]
    # an earlier status moves the day that the payout is held against
    assert streams([_move("b", "2026-02-01 00:00:00")], []) == [a, ("b", "missing_payout", ts("2026-02-01 00:00:00"), ts(first))]
    again = streams([], [], checkpoint="another", files=3, ended=True)
    assert [r[0] for r in again] == ["a", "b", "y"]
