"""Plan shape: the work stays distributed and JVM-side."""

import contextlib
import io

from fixtures import raw_frame
from test_models import build

from tallyhouse.operators import analytics
from tallyhouse.operators.dedup import earliest_orders


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_dedup_limits_groups_before_the_shuffle(spark):
    lines = plan_text(earliest_orders(raw_frame(spark))).splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(order_id" in line)
    assert len(limits) == 2
    assert limits[-1] > exchange


def test_reports_run_without_python_and_broadcast_lookups(spark):
    m = build(spark)
    text = plan_text(analytics.performance_by_region(m["orders"], m["country"], m["region"], m["product"]))
    assert "Python" not in text and "ArrowEval" not in text
    assert "BroadcastHashJoin" in text
    assert "count(distinct" not in text.lower()
