import datetime as dt

from spendlens.functions.calendar import date_dimension


def test_week_numbers_and_weekend(spark):
    cal = {r.date: r for r in date_dimension(spark, dt.date(2028, 12, 31)).collect()}
    assert cal[dt.date(2020, 1, 1)].quarter == "Q1" and cal[dt.date(2020, 1, 1)].year_month == "2020-01"
    assert cal[dt.date(2021, 1, 1)].week_number == 1 and cal[dt.date(2021, 1, 1)].is_weekend
    assert cal[dt.date(2021, 1, 3)].week_number == 2 and not cal[dt.date(2021, 1, 3)].is_weekend
    assert cal[dt.date(2028, 12, 31)].week_number == 54
    assert cal[dt.date(2024, 3, 1)].month_name == "March" and cal[dt.date(2024, 3, 1)].day_name == "Friday"
    assert len(cal) == (dt.date(2028, 12, 31) - dt.date(2020, 1, 1)).days + 1
