"""Action messages: which rows count as clicks, and that each value is parsed once."""

from tidepool.plans import topics

SCHEMA = "topic string, partition int, msg_offset bigint, msg_key string, value string, publish_ts timestamp_ntz"


def _messages(spark, values):
    """Made-up messages for these tests, one for each ``(partition, msg_offset, value)``."""
    return spark.createDataFrame([("user-actions", p, o, None, v, None) for p, o, v in values], SCHEMA)


def test_each_action_value_is_parsed_once(spark):
    df = topics.clicks(_messages(spark, [(0, 0, "{}")]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(") == 1


def test_clicks_of_odd_and_repeated_messages(spark):
    click = '{"user_id": 7, "action": "click", "timestamp": "2024-03-01T00:00:03.616"}'
    rows = [(0, 1, click), (0, 1, click), (1, 1, click), (None, 2, click), (None, 2, click), (0, 3, None), (0, 4, ""), (0, 5, click[:-1]),
            (0, 6, f"[{click}]"), (0, 7, click.replace("click", "CLICK")), (0, 8, click.replace("7", '"7"', 1)), (0, 9, click.replace("-03-", "-13-"))]
    got = topics.clicks(_messages(spark, rows).coalesce(1)).collect()
    assert sorted((str(r.partition), r.msg_offset) for r in got) == [("0", 1), ("1", 1), ("None", 2)]
    assert {(r.user_id, r.action, r.ts.isoformat()) for r in got} == {(7, "click", "2024-03-01T00:00:03.616000")}
