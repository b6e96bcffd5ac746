"""CSV records assembled from landed lines, typed by the loaders' rules."""

import datetime as dt
from decimal import Decimal

from spendlens.schemas import CAMPAIGN, FACT, LANDED_SCHEMA
from spendlens.sources import landed as L
from spendlens.sources.ingest import ingest_rejects

T0 = dt.datetime(2026, 1, 1)


def _lines(spark, path, lines):
    return spark.createDataFrame([(path, T0, i + 1, s) for i, s in enumerate(lines)], LANDED_SCHEMA)


def test_campaign_records_streaming_and_strict(spark):
    # Made-up campaign file with a byte-order mark, CR line ends, quoted
    # commas, doubled quotes, a quoted line break, bad numbers and blank tail.
    lines = [
        "﻿campaign_id,campaign_name,channel\r",
        '1,"a, b",S\r',
        "2,NULL,null",
        '3,,""',
        '4,"x ""y"" z",S',
        "5,short",
        "6,a,b,extra",
        "x,a,b",
        '7,"l1',
        'l2",S',
        "NULL,a,b",
        "",
        "",
    ]
    recs = L.records(_lines(spark, "dim_campaign/f.csv", lines), block=4)
    loose = {r.file_row: r for r in L.parse_records(recs, CAMPAIGN).collect()}
    strict = {r.file_row: r for r in L.parse_records(recs, CAMPAIGN, strict=True).collect()}
    assert sorted(loose) == list(range(1, 10))
    assert loose[1].campaign_name == "a, b" and loose[1].channel == "S"
    assert loose[2].campaign_name is None and loose[2].channel is None
    assert loose[3].campaign_name is None and loose[3].channel == ""
    assert loose[4].campaign_name == 'x "y" z'
    assert loose[5].accepted and loose[5].channel is None
    assert loose[6].accepted and loose[6].channel == "b"
    assert not loose[7].accepted and loose[7].failed_column == "campaign_id"
    assert loose[8].campaign_name == "l1\nl2" and loose[8].line_no == 9
    assert loose[9].accepted and loose[9].campaign_id is None
    assert not strict[5].accepted and not strict[6].accepted
    assert strict[1].accepted and strict[8].accepted


def test_fact_typing(spark):
    lines = [
        "date,ad_id,country,city,device,impressions,clicks,conversions,cost",
        "2024-01-01,1,C,X,M,1,1.5,0,1.005",
        "2024-01-01,1,C,X,M,1,1,0,10000000000",
        "2024-02-30,1,C,X,M,1,1,0,1",
        "2024,1,C,X,M,1,1,0,1",
        "05-Mar-2024,1,C,X,M,-2.5,1,0,-1.004",
        "03/05/2024,1,C,X,M,12x,1,0,1",
    ]
    out = {r.file_row: r for r in L.parse_records(L.records(_lines(spark, "fact_ad_performance/f.csv", lines)), FACT).collect()}
    assert out[1].clicks == 2 and out[1].cost == Decimal("1.01")
    assert out[2].failed_column == "cost"
    assert out[3].failed_column == "date" and out[4].failed_column == "date"
    assert out[5].date == dt.date(2024, 3, 5) and out[5].impressions == -3 and out[5].cost == Decimal("-1.00")
    assert out[6].date == dt.date(2024, 3, 5) and out[6].failed_column == "impressions"


def test_running_sum_crosses_blocks(spark):
    # A quoted field spanning a block boundary still joins into one record.
    lines = ["a,b,c"] + [f"{i},n,c" for i in range(1, 6)] + ['6,"x', "y", 'z",c', "7,n,c"]
    recs = L.records(_lines(spark, "dim_campaign/g.csv", lines), block=3).collect()
    by_row = {r.file_row: r.record for r in recs}
    assert by_row[6] == '6,"x\ny\nz",c' and by_row[7] == "7,n,c" and len(by_row) == 7


def test_a_quote_inside_an_unquoted_field_is_text(spark):
    # Made-up campaign names with inch marks, and a quoted line break right after them.
    lines = ["a,b,c", '1,15" screen,S', "2,n,c", '3,"x', '27" wide",c', '4,5",c', '5,"a ""b""",c', '6,"open', "", 'end",c', "7,n,c"]
    for block in (2, 3, 100):
        recs = L.records(_lines(spark, "dim_campaign/h.csv", lines), block=block)
        names = {r.campaign_id: r.campaign_name for r in L.parse_records(recs, CAMPAIGN).collect()}
        assert names[1] == '15" screen' and names[2] == "n" and names[4] == '5"' and names[5] == 'a "b"'
        assert names[6] == "open\n\nend" and names[7] == "n"
        assert sorted(r.file_row for r in recs.collect()) == list(range(1, len(names) + 1))


def test_only_empty_lines_at_the_end_are_left_out(spark):
    lines = ["", "1,n,c", "", "2,n,c", "", "\r", ""]
    for block in (2, 100):
        recs = L.records(_lines(spark, "dim_campaign/e.csv", lines), block=block)
        found = {r.file_row: (r.campaign_id, r.accepted) for r in L.parse_records(recs, CAMPAIGN).collect()}
        assert found == {1: (1, True), 2: (None, True), 3: (2, True)}
        assert [r.file_row for r in L.parse_records(recs, CAMPAIGN, strict=True).where("not accepted").collect()] == [2]
    assert L.records(_lines(spark, "dim_campaign/e.csv", ["", ""])).count() == 0


def test_a_quote_left_open_rejects_its_record_alone(spark):
    # A made-up file that is cut within a quoted field.
    lines = ["a,b,c", '1,"x', 'y",c', '2,"open, and', "3,n,c", "", "4,n,c", ""]
    for block in (2, 3, 100):
        recs = L.records(_lines(spark, "dim_campaign/u.csv", lines), block=block)
        found = {r.file_row: (r.record, r.failed_column) for r in L.parse_records(recs, CAMPAIGN).collect()}
        assert found == {1: ('1,"x\ny",c', None), 2: ('2,"open, and', "campaign_name")}
        rejects = ingest_rejects(_lines(spark, "dim_campaign/u.csv", lines)).collect()
        assert [(r.file_row, r.line_no, r.failed_column) for r in rejects] == [(2, 4, "campaign_name")]
