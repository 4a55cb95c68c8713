"""The weather service's client, the refusal of rows without keys, and the export's format."""

import datetime as dt
import io
import tempfile
import urllib.error
import urllib.request

import pandas as pd
import pyarrow.parquet as pq
import pytest

from platewise.operators.checks import out_of_range_counts
from platewise.sources.weather_service import append_readings, export_readings, http_transport

READING = "outlet_id long, timestamp timestamp, temperature_2m double, relative_humidity_2m double, wind_speed_10m double"


class Answer(io.BytesIO):
    status = 200


def test_http_answers_and_failures_become_rows(monkeypatch):
    asked = []

    def opened(url, timeout):
        # Made-up service: one answer, one refusal and one timeout.
        asked.append((url, timeout))
        if "latitude=1.5" in url:
            return Answer(b'{"hourly": {}}')
        if "latitude=99.0" in url:
            raise urllib.error.HTTPError(url, 400, "Bad Request", {}, io.BytesIO(b'{"error": true}'))
        raise TimeoutError("too late")

    monkeypatch.setattr(urllib.request, "urlopen", opened)
    requests = pd.DataFrame({"latitude": [1.5, 99.0, 3.0], "longitude": [2.0] * 3, "start_date": ["2024-01-01"] * 3,
                             "end_date": ["2024-01-02"] * 3})
    rows = http_transport("http://weather.test", timeout=5)(requests).astype(object)
    rows = rows.where(rows.notna(), None).values.tolist()
    assert rows[0] == [200, '{"hourly": {}}', None]
    assert rows[1][:2] == [400, '{"error": true}'] and rows[2] == [None, None, "TimeoutError: too late"]
    assert asked[0] == ("http://weather.test?latitude=1.5&longitude=2.0&start_date=2024-01-01&end_date=2024-01-02"
                        "&hourly=temperature_2m%2Crelative_humidity_2m%2Cwind_speed_10m&timezone=UTC", 5)


def test_readings_without_outlet_or_time_are_refused(spark):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS refused_test LOCATION '{tempfile.mkdtemp(prefix='refused-')}/db'")
    moment = dt.datetime(2024, 1, 1)
    for bad in [(None, moment, 1.0, 2.0, 3.0), (1, None, 1.0, 2.0, 3.0)]:
        rows = spark.createDataFrame([(1, moment, 1.0, 2.0, 3.0), bad], READING)
        with pytest.raises(ValueError, match="1 readings have no outlet or time"):
            append_readings(spark, rows, "refused_test.weather", "load")
    assert spark.table("refused_test.weather").count() == 0


def test_export_is_named_after_its_range_and_holds_milliseconds(spark):
    root = tempfile.mkdtemp(prefix="export-")
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 5), 1.0, 2.0, 3.0)], READING).coalesce(1)
    path = export_readings(spark, rows, f"{root}/", "2024-01-01", "2024-01-02")
    assert path == f"{root}/weather_2024-01-01_2024-01-02.parquet"
    assert pq.read_schema(spark.read.parquet(path).inputFiles()[0].removeprefix("file://")).field("timestamp").type.unit == "ms"


def test_range_check_options(spark):
    rows = spark.createDataFrame([(0, 1.0), (5, None), (6, 2.0), (None, 9.0)], "a long, b double")
    counts = lambda **options: [r.failures for r in out_of_range_counts(rows, "t", [("a", 0, 5), ("b", None, 2)], **options).collect()]
    assert counts() == [1, 1] and counts(inclusive=False) == [3, 2] and counts(where=rows["b"] < 5) == [1, 0]
