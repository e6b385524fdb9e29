"""One pass over several batches gives what each batch has to store."""

from __future__ import annotations

import datetime as dt

from dimflow.operators import history as H
from dimflow.sources.tables import HISTORY_SCHEMA, RAW_SCHEMA
from test_legacy_catch_up import OPEN, T0, _hist, _raw


def test_a_version_is_stored_open_and_again_when_a_later_batch_ends_it(spark):
    # Made-up brands: 7 changes in two batches, twice in the second; 8 only repeats its state.
    history = spark.createDataFrame([_hist(1, 7, "a"), _hist(2, 8, "a")], HISTORY_SCHEMA)
    raw = spark.createDataFrame([_raw(10, 7, "b", 5), _raw(20, 7, "c", 6), _raw(21, 7, "d", 6), _raw(11, 8, "a", 5)], RAW_SCHEMA)
    rows = H.load_rows_by_batch(history, raw, [5, 6]).collect()

    def until(vid):
        return T0 + dt.timedelta(hours=vid, microseconds=-1)

    assert sorted((r._run, r.brand_hist_id, r.brand_id, r.to_time, r._old) for r in rows) == [
        (5, 1, 1, until(10), True), (5, 10, 1, OPEN, False),
        (6, 10, 1, until(20), True), (6, 20, 1, until(21), False), (6, 21, 1, OPEN, False)]
