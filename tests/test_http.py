"""Tests for building and sending HTTP requests. No test opens a connection; the URLs and API key are fake."""

import gzip
import io
from datetime import datetime, timezone
from email.message import Message
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl
from uuid import uuid4

import pytest

from docklake.feeds import REGIONS, STATIONS, STATUS, WEATHER
from docklake.jobs.load import LoadReport, RejectedPollError
from docklake.jobs.polling import Poller, extract, land_polls
from docklake.sources import http
from docklake.sources.dataset import SITE_SCHEMA, SYSTEM_SCHEMA
from docklake.sources.endpoints import (
    WEATHER_KEY_NAME,
    MissingApiKeyError,
    WeatherService,
    build_site_requests,
    build_system_requests,
)
from docklake.sources.http import Response, Request, TransportError, http_get
from docklake.streaming.ingest import ten_minute_job
from docklake.streaming.live import start_polling
from tests.support import (
    assert_same_rows,
    make_feed_body,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    make_weather_body,
)

KEY = "made up/key"
WEATHER_URL = "https://weather.example/current"


def systems(spark, *hosts: str):
    return create_df(
        spark,
        [
            (system_id, None, f"https://{host}.example")
            for system_id, host in enumerate(hosts)
        ],
        SYSTEM_SCHEMA,
    )


def make_weather_poller(spark, transport) -> Poller:
    sites_df = create_df(spark, [("r", 40.5, -74.25)], SITE_SCHEMA)
    return Poller(
        sites=sites_df,
        weather_service=WeatherService(WEATHER_URL, KEY),
        transport=transport,
        tasks=1,
    )


def headers(**values: str) -> Message:
    message = Message()
    for name, value in values.items():
        message[name.replace("_", "-")] = value
    return message


def test_feed_urls_ignore_trailing_slashes(spark):
    systems_df = create_df(
        spark,
        [(1, None, "https://a.example/en"), (2, None, "https://b.example//")],
        SYSTEM_SCHEMA,
    )
    expected = [
        ("https://a.example/en/system_regions.json",),
        ("https://b.example/system_regions.json",),
    ]
    assert_same_rows(build_system_requests(systems_df, REGIONS).select("url"), expected)


def test_site_requests_skip_invalid_coordinates(spark):
    sites = [
        ("edge", -90.0, 180.0),
        ("zero", 0.0, 0.0),
        ("a", 90.5, 0.0),
        ("b", None, 1.0),
        ("c", float("nan"), 1.0),
    ]
    requests_df = build_site_requests(create_df(spark, sites, SITE_SCHEMA), WEATHER_URL)
    assert_same_rows(
        requests_df.drop("lat", "lon"),
        [(name, WEATHER_URL, "metric", 30) for name in ("edge", "zero")],
    )


def test_api_key_uses_secret_store_with_environment_fallback(monkeypatch, caplog):
    def failing_store(_name: str) -> str:
        raise PermissionError(KEY)

    monkeypatch.setenv(WEATHER_KEY_NAME, "from the environment")
    assert (
        WeatherService.from_secrets(WEATHER_URL, {WEATHER_KEY_NAME: KEY}.get).key == KEY
    )
    for store in (None, {}.get, failing_store):
        assert (
            WeatherService.from_secrets(WEATHER_URL, store).key
            == "from the environment"
        )
    assert KEY not in caplog.text

    monkeypatch.delenv(WEATHER_KEY_NAME)
    with pytest.raises(MissingApiKeyError):
        WeatherService.from_secrets(WEATHER_URL)


def test_lands_timestamped_row_for_every_outcome_without_refetching(
    spark, schema, namespace, tmp_path
):
    def fake_transport(request: Request) -> Response:
        (tmp_path / uuid4().hex).write_text(str(request.timeout_seconds))
        if "slow" in request.url:
            raise TransportError("Timeout")
        if "broken" in request.url:
            raise ValueError(request.url)
        return (
            Response(500, "sorry") if "down" in request.url else Response(200, "Café")
        )

    started_at = datetime.now(timezone.utc)
    poller = Poller(
        systems(spark, "fine", "down", "slow", "broken"), transport=fake_transport
    )
    assert land_polls(poller.responses(STATUS), STATUS, schema=schema) == 4

    landed_df = namespace.read(STATUS.polls_table)
    outcomes = [
        (200, None, "Café"),
        (500, None, "sorry"),
        (None, "Timeout", None),
        (None, "ValueError", None),
    ]
    assert_same_rows(
        landed_df.drop("poll_id", "fetched_at"),
        [(i, *outcome) for i, outcome in enumerate(outcomes)],
    )
    assert all(
        started_at <= fetched_at <= datetime.now(timezone.utc)
        for (fetched_at,) in collect_sorted_rows(landed_df.select("fetched_at"))
    )
    assert landed_df.select("poll_id").distinct().count() == 4
    assert [attempt.read_text() for attempt in tmp_path.iterdir()] == ["30"] * 4


def test_api_key_is_sent_but_not_exposed_in_rows_or_query_plan(spark):
    poller = make_weather_poller(
        spark, lambda request: Response(401, str(sorted(request.params.items())))
    )
    responses_df = poller.responses(WEATHER)
    expected_params = [
        ("appid", "[redacted]"),
        ("lat", "40.5"),
        ("lon", "-74.25"),
        ("units", "metric"),
    ]
    assert responses_df.first().body == str(expected_params)
    assert KEY not in get_query_plan(responses_df) + repr(poller)


def test_extract_polls_and_loads_in_one_step(spark, schema, namespace):
    body = make_weather_body()
    report = extract(
        make_weather_poller(spark, lambda _: Response(200, body)),
        WEATHER,
        schema=schema,
    )
    assert report == LoadReport("weather", rows_appended=1, polls_rejected=0)
    assert_same_rows(
        namespace.read(WEATHER.table).select("region_id", "temp"), [("r", 11.5)]
    )


@pytest.mark.parametrize(
    "feed", [STATUS, STATIONS, REGIONS, WEATHER], ids=lambda feed: feed.name
)
@pytest.mark.parametrize("reason", ["http_status", "transport"])
def test_strict_extract_fails_on_http_error_or_timeout(spark, schema, feed, reason):
    def fake_transport(_request: Request) -> Response:
        if reason == "transport":
            raise TransportError("Timeout")
        return Response(500, "")

    system_poller = Poller(systems(spark, "down"), transport=fake_transport, tasks=1)
    with pytest.raises(RejectedPollError, match=reason):
        extract(
            (
                make_weather_poller(spark, fake_transport)
                if feed == WEATHER
                else system_poller
            ),
            feed,
            schema=schema,
            strict=True,
        )


def test_live_polling_lands_one_response_per_system_per_trigger(spark, schema):
    body = make_feed_body(STATUS, [{"station_id": "a"}])
    poller = Poller(
        systems(spark, "one", "two", "three"),
        transport=lambda _: Response(200, body),
        tasks=2,
    )
    for _ in range(2):
        start_polling(poller, STATUS, schema=schema, every=None).awaitTermination()
    assert ten_minute_job(spark, schema=schema, every=None) == [
        LoadReport("status", 6, 0),
        LoadReport("weather", 0, 0),
    ]


def test_default_transport_appends_query_params_and_decodes_body(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (
            f"{WEATHER_URL}?v=2&appid=made+up%2Fkey",
            30,
        )
        compressed_body = io.BytesIO(gzip.compress("Café".encode("latin-1")))
        return addinfourl(
            compressed_body,
            headers(content_encoding="gzip", content_type="text/json; charset=latin-1"),
            "",
            200,
        )

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert http_get(Request(f"{WEATHER_URL}?v=2", 30, {"appid": KEY})) == Response(
        200, "Café"
    )


def test_default_transport_rejects_oversized_decompressed_body(monkeypatch):
    compressed_body = io.BytesIO(gzip.compress(bytes(2**22)))
    monkeypatch.setattr(
        http,
        "urlopen",
        lambda *_, timeout: addinfourl(
            compressed_body, headers(content_encoding="gzip"), ""
        ),
    )
    monkeypatch.setattr(http, "MAX_BODY_BYTES", 2**21)
    with pytest.raises(TransportError, match="BodyTooLarge"):
        http_get(Request(WEATHER_URL, 30))


def test_default_transport_returns_http_error_as_response(monkeypatch):
    def fake_urlopen(request, timeout):
        raise HTTPError(
            request.full_url, 503, "Unavailable", headers(), io.BytesIO(b"later")
        )

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert http_get(Request(WEATHER_URL, 30)) == Response(503, "later")


@pytest.mark.parametrize(
    ("failure", "kind"),
    [
        (TimeoutError(), "Timeout"),
        (URLError(TimeoutError()), "Timeout"),
        (URLError(OSError(KEY)), "ConnectionError"),
    ],
)
def test_default_transport_reports_only_error_type(monkeypatch, failure, kind):
    def fake_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    with pytest.raises(TransportError, match=f"^{kind}$"):
        http_get(Request(WEATHER_URL, 30))


def test_default_transport_rejects_file_urls():
    with pytest.raises(TransportError, match="UnsupportedScheme"):
        http_get(Request(f"file://{__file__}", 30))
