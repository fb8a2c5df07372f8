"""Landed JSON answers come back unchanged, and broken files are named."""

from __future__ import annotations

import json

import pytest

from casavista.operators.feeds import census_records, rate_records
from casavista.plans import feeds


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_answers_come_back_as_they_were_landed(spark, request, scratch, folder):
    tables = request.getfixturevalue(folder)
    expected = []
    for r in spark.read.parquet(f"{tables}/census_payload.parquet").collect():
        header, *lines = json.loads(r.payload)
        expected += [("census", r.state_fips, r.fetched_at, str(r.year), name, value)
                     for line in lines for name, value in zip(header, line)]
    for r in spark.read.parquet(f"{tables}/rate_feed.parquet").collect():
        expected += [("rates", r.series_id, r.fetched_at, o.date, "value", o.value) for o in r.observations
                     if o.date >= "2000-01-01"]
    found = [tuple(r) for r in feeds.read_landed_json(spark, tables, f"{scratch}/json").collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert spark.read.schema("file string").json(f"{scratch}/json/unreadable").isEmpty()


def test_files_of_another_form_give_no_records_but_their_names(spark):
    # Made-up answers, some cut off or of another kind on purpose.
    census = {"good": '[["NAME", "x"], ["A b", null], ["c"]]', "header": '[["NAME"]]', "cut": '[["NAME"], ["a"',
              "object": '{"error": 1}', "empty": "", "none": "[]", "html": "<html></html>"}
    rates = {"good": '{"observations": [{"date": "2000-01-01", "value": " ."}, {"date": "1999-12-31", "value": "1"}, '
                     '{"date": "2001-02-30", "value": "2"}]}', "nothing": '{"observations": []}',
             "cut": '{"observations": [{"date": "2001-01-01", "value": "1"}', "list": "[1]", "other": '{"a": 1}'}

    def records(answers, read, about):
        rows = [(name, None, text, name) for name, text in answers.items()]
        frame = spark.createDataFrame(rows, "entity string, fetched_at timestamp_ntz, text string, file string")
        if about:
            frame = frame.selectExpr("*", "'2020' as period")
        found = read(frame).collect()
        return [(r.entity, r.period, r.field, r.value) for r in found if r.field], {r.file for r in found if not r.field}

    assert records(census, census_records, True) == (
        [("good", "2020", "NAME", "A b"), ("good", "2020", "x", None), ("good", "2020", "NAME", "c"),
         ("good", "2020", "x", None)], {"cut", "object", "empty", "none", "html"})
    assert records(rates, rate_records, False) == (
        [("good", "2000-01-01", "value", " .")], {"cut", "list", "other"})
