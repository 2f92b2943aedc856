"""Properties over generated tables: input order and partitioning never change a result (inputs are made up)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from haulcast.operators import features as feat
from haulcast.operators import reports as rep
from haulcast.operators import timeline as tl
from tests.tables import entry_rows, log_rows

values = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 10_000.0, 25_000.0]))
log_row = st.fixed_dictionaries(
    {
        "site_id": st.integers(1, 3),
        "day": st.dates(dt.date(2026, 11, 1), dt.date(2027, 1, 15)),
        "production_kg": values,
        "backlog_kg": values,
        "harvesters": st.one_of(st.none(), st.integers(0, 3)),
        "weigh_hour": st.one_of(st.none(), st.sampled_from([0.0, 1.0, 3.0, 14.0])),
    }
)
entry_row = st.fixed_dictionaries(
    {
        "site_id": st.integers(1, 3),
        "day": st.one_of(st.none(), st.sampled_from(["2026-12-30", "2027-01-02", "bad", " 2027-01-05 "])),
        "production_kg": values,
        "trips": st.one_of(st.none(), st.integers(-1, 5)),
    }
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(logs=st.lists(log_row, max_size=25), entries=st.lists(entry_row, max_size=10), seed=st.integers(0, 5))
def test_results_do_not_depend_on_row_order(spark, logs, entries, seed):
    numbered = [{**e, "seq": i} for i, e in enumerate(entries)]

    def run(log_list, entry_list, parts):
        t = tl.build_timeline(
            tl.clean_daily_log(log_rows(spark, log_list).repartition(parts)),
            tl.upsert_entries(tl.check_submissions(entry_rows(spark, entry_list).repartition(parts))),
        )
        features = sorted(tuple(r) for r in feat.feature_table(t).collect())
        summary = sorted(tuple(r) for r in rep.period_summary(rep.recent_period(t, dt.datetime(2027, 1, 9, 12))).collect())
        return features, summary

    shuffled_logs = logs[seed:] + logs[:seed]
    shuffled_entries = list(reversed(numbered))
    assert run(logs, numbered, 1) == run(shuffled_logs, shuffled_entries, 3)
