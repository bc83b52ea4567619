"""User-days that are expanded from a few rows don't pass through Spark's driver."""

import re
from itertools import takewhile

from daytally.operators import habits as H


def depth(line):
    return re.match(r"[ :+-]*", line).end()


def test_expanded_days_are_not_broadcast(spark):
    habits = spark.sql("select 1L habit_id, 2L user_id, 'daily' schedule, date'2024-01-01' start_date, false archived")
    marks = spark.sql("select 1L habit_id, 2L user_id, date'2024-01-02' date, true completed")
    found = H.habit_day_summary(habits, marks, "2024-01-01", "2024-01-03")
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    sent = [i for i, line in enumerate(plan) if "BroadcastExchange" in line]
    assert not [i for i in sent if any("Generate" in x for x in takewhile(lambda x: depth(x) > depth(plan[i]), plan[i + 1:]))]
    assert [tuple(r)[2:] for r in found.orderBy("date").collect()] == [(1, None), (1, 1), (1, None)]
