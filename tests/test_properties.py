"""Property checks: replay equals a plain set fold; serialisers are pluggable."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadcdc import jobs
from quadcdc.operators import notify as nt
from quadcdc.plans import changelog as cl
from tests.conftest import at

R = "repo:herbarium/r"
LDP = "http://www.w3.org/ns/ldp#"

change = st.tuples(
    st.sampled_from(["containment-add", "containment-delete"]),
    st.integers(min_value=0, max_value=3),      # which child
    st.integers(min_value=0, max_value=5),      # seconds (ties allowed)
    st.booleans(),                              # redelivered
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=12))
def test_replay_equals_set_fold(spark, tables, history):
    rows, seq = [], 0
    for topic, n, sec, again in history:
        seq += 1
        value = f"<{R}> <{LDP}contains> <{R}/{n}> <{LDP}PreferContainment> ."
        rows.append((seq, topic, R, value, at(sec)))
        if again:
            rows.append((seq, topic, R, value, at(sec)))
    folder = tables(rows)
    live = set()
    for s, topic, _, value, ts in sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[4], r[0])):
        child = value.split("> <")[2]
        (live.add if topic == "containment-add" else live.discard)(child)
    got = {r.object for r in jobs.replay_changes(spark, folder).collect()}
    assert got == live


def test_pandas_serializer_plugs_in(spark, small_dir):
    @F.pandas_udf("string")
    def compact(ids: pd.Series, seqs: pd.Series) -> pd.Series:
        return ids.str.cat(seqs.astype(str), sep="#").where(seqs % 2 == 0, "")

    def serializer(fields):
        return compact(F.col(fields["object_id_col"]), fields["seq"])

    inputs = cl.open_inputs(spark, small_dir)
    events = nt.build_notifications(inputs.messages(), inputs.tenants, serializer=serializer).collect()
    default = nt.build_notifications(inputs.messages(), inputs.tenants).collect()
    assert events and all(e.source_seq % 2 == 0 and e.value == f"{e.object_id}#{e.source_seq}" for e in events)
    assert {e.source_seq for e in events} == {e.source_seq for e in default if e.source_seq % 2 == 0}
