"""Which dashboard requests are set aside; the texts are made up for the test."""

from laborlens.sources.requests import parse_requests


def test_only_whole_objects_with_object_filters_are_answered(spark):
    good = ['{"dashboard_type": "hours"}', '```json\n{"filters": {"office": "X"}}\n```', "{}", '{"filters": null}']
    bad = ['{"dashboard_type":"hours"} trailing words', '{"filters":"x"}', '{"filters":["x"]}', "[1]", "words",
           '{"dashboard_type": "ho', "", None]
    table = spark.createDataFrame(list(enumerate(good + bad)), "request_id long, request_json string")
    answered, set_aside = parse_requests(table)
    assert sorted(r.request_id for r in answered.collect()) == list(range(len(good)))
    assert sorted(r.request_id for r in set_aside.collect()) == list(range(len(good), len(good + bad)))
