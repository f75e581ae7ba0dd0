"""Generated inputs checked against brute-force versions in pandas."""

from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metroscope.operators import growth as g
from metroscope.sources import observations as obs

OBS_SCHEMA = "series_id string, year int, period string, value string, footnote_codes string"

values = st.sampled_from(["1.0", " 1.00", "-", " - ", "0", "2.5", "-1.5", "(NA)", "1.2.3", "10", ".5", "12."])
rows = st.lists(
    st.tuples(
        st.sampled_from(["A", " A", "B ", "B"]),
        st.integers(2009, 2011),
        st.sampled_from(["M01", "M13", " M01"]),
        values,
        st.sampled_from([None, "R", "P"]),
    ),
    min_size=1,
    max_size=30,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_force_load(data):
    kept = {}
    for sid, year, period, value, foot in data:
        v = value.strip()
        if v == "-":
            num = Decimal(0)
        else:
            try:
                float(v)
                if v.count(".") > 1 or not any(ch.isdigit() for ch in v):
                    continue
                num = Decimal(v)
            except ValueError:
                continue
        key = (sid.strip(), year, period.strip())
        cand = (num, v, v == "-", foot is not None, foot or "")
        if key not in kept or cand < kept[key]:
            kept[key] = cand
    return sorted((k[0], k[1], k[2], float(c[0]), c[2]) for k, c in kept.items())


@SETTINGS
@given(rows)
def test_load_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, OBS_SCHEMA)
    got = sorted(
        (r.series_id, r.year, r.period, float(r.value), r.missing)
        for r in obs.load(df.repartition(3)).collect()
    )
    assert got == brute_force_load(data)


series = st.lists(st.integers(0, 50), min_size=1, max_size=8)


@SETTINGS
@given(st.lists(series, min_size=1, max_size=4))
def test_growth_matches_brute_force(spark, all_values):
    data = [(a, 2010 + i, v) for a, vals in enumerate(all_values) for i, v in enumerate(vals)]
    df = spark.createDataFrame(data, "area_code int, year int, value bigint").repartition(2)
    got = {(r.area_code, r.year): r.yearly_growth_pct for r in g.yearly_growth(df).collect()}
    cum = {(r.area_code, r.year): r.cumulative_growth_pct for r in g.cumulative_growth(df).collect()}
    pdf = pd.DataFrame(data, columns=["a", "y", "v"])
    for a, grp in pdf.groupby("a"):
        vals = list(grp.sort_values("y").v)
        base = vals[0]
        for i, v in enumerate(vals):
            prev = vals[i - 1] if i else None
            want = 0.0 if prev is None else (None if prev == 0 else (v - prev) * 100.0 / prev)
            want_cum = None if base == 0 else (v - base) * 100.0 / base
            assert got[(a, 2010 + i)] == want
            assert cum[(a, 2010 + i)] == want_cum
