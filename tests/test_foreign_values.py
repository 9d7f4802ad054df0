"""The privacy audit against the bodies of the messages themselves."""

import json
from collections import defaultdict

import pytest

from cargolens import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_equals_what_the_bodies_show(spark, scale):
    want = defaultdict(lambda: [0, 0, set(), set()])
    for m in jobs.all_messages(spark, data_dir(scale)).where("message_kind = 'DIFF'").collect():
        steps = json.loads(m.body)["changes"]
        shown = {v for step in (steps if isinstance(steps, list) else [steps]) for v in step.get("customer_id", {}).values()}
        others = shown - {None, m.customer_id}
        row = want[m.customer_id]
        row[0] += 1
        if others:
            row[1] += 1
            row[2].add(m.file_nbr)
            row[3] |= others
    got = {r.customer_id: tuple(r)[1:] for r in jobs.foreign_value_audit(spark, data_dir(scale)).collect()}
    assert got == {c: (n, f, len(s), sorted(o)) for c, (n, f, s, o) in want.items()}
    assert scale != "odd" or any(f for _, f, *_ in got.values())
