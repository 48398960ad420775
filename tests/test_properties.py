"""Properties checked on generated inputs."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens import schema
from flowlens.operators import profiling
from flowlens.sources import export_lines


@given(st.floats(min_value=1e-6, max_value=200.0))
def test_chi2_tail_matches_closed_forms(x):
    assert math.isclose(profiling.chi2_survival(x, 2), math.exp(-x / 2), rel_tol=1e-9, abs_tol=1e-300)
    assert math.isclose(profiling.chi2_survival(x, 1), math.erfc(math.sqrt(x / 2)), rel_tol=1e-7, abs_tol=1e-300)


GOOD = {"string": "tcp", "int": "42", "bigint": "4000000000", "float": "1.5e3"}
# Made-up malformed field text of the kinds probe exports carry.
BAD = {"int": ["n/a", "４２", "99999999999", "+7", " 3"], "bigint": ["1.0", "x"], "float": ["n/a", "1,5", "."]}


@st.composite
def export_line(draw):
    fields, bad = [], False
    for name, kind in schema.EXPORT_FIELDS:
        choice = draw(st.sampled_from(["good", "empty", "bad"] if kind in BAD else ["good", "empty"]))
        if choice == "bad":
            fields.append(draw(st.sampled_from(BAD[kind])))
            bad = True
        else:
            fields.append(GOOD[kind] if choice == "good" else "")
    return ",".join(fields), bad


@settings(max_examples=5, deadline=None)
@given(st.lists(export_line(), min_size=5, max_size=20))
def test_line_classification(spark, lines):
    rows = [("f.csv", i + 2, text) for i, (text, _) in enumerate(lines)]
    rows.append(("f.csv", 1, "﻿ SRCIP ,sport"))
    rows.append(("f.csv", len(rows) + 1, "1,2,3"))
    rows.append(("f.csv", len(rows) + 1, "   "))
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    kinds = {r.line_no: (r.kind, r.reason) for r in export_lines.classify_lines(df).collect()}
    for i, (_, bad) in enumerate(lines):
        kind, reason = kinds[i + 2]
        assert kind == ("bad" if bad else "good")
        assert (reason is not None) == bad
    assert kinds[1][0] == "header"
    assert kinds[len(lines) + 2] == ("bad", "expected 49 fields, found 3")
    assert kinds[len(lines) + 3][0] == "empty"
