"""Reports on small made-up rows with the odd cases that recorded tables may lack."""

import datetime as dt

from oracle import rows_of
from tidepool.operators.json_fields import count_fields
from tidepool.plans import topics


def _day(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def test_fields_of_documents(spark):
    bodies = ['{"a": [{"b": 1}, {"b": "x"}, {"b": 2}], "c": {}}', '{"a": [], "c": null, "c": true}', '{"a.b": 1e400, "": [[]]}', '[1]', 'no json',
              '{"a": NaN}', None, '{"a": ' + "[" * 200_000, '{"\\ud800": ' + "9" * 5000 + "}"]
    got = count_fields(spark.createDataFrame([(b,) for b in bodies], "body string"), "body")
    assert {(r.path, r.type): r.documents for r in got.collect()} == {
        ("a", "array"): 2, ("a[]", "object"): 1, ("a[].b", "number"): 1, ("a[].b", "string"): 1, ("c", "object"): 1, ("c", "null"): 1,
        ("c", "boolean"): 1, ("a.b", "number"): 1, ("", "array"): 1, ("[]", "array"): 1, ("?", "number"): 1}


def test_funnel_needs_the_steps_in_order(spark):
    steps = {1: "view click purchase", 2: "click view purchase", 3: "click purchase view click", 4: "click purchase", 5: "view purchase click purchase", 6: "VIEW click"}
    rows = [(user, action, _day(1, hour)) for user, actions in steps.items() for hour, action in enumerate(actions.split())]
    # clicked at the very time of the view, which is not after it
    rows += [(7, "view", _day(2)), (7, "click", _day(2))]
    got = topics.purchase_funnel(spark.createDataFrame(rows, "user_id long, action string, ts timestamp_ntz"))
    assert rows_of(got) == [(dt.date(2024, 3, 1), 4, 3, 2), (dt.date(2024, 3, 2), 1, 0, 0)]
