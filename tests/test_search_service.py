"""Search service tests. The URL and responses are mocked; no network connection is opened."""

import io
import urllib.error
import urllib.request

import pytest

from tests.rows import make_match_response, search, make_snapshot
from tests.support import sorted_rows
from viewmart.plans.titles.fetching import fetch_missing_responses
from viewmart.schemas import SEARCHES, SNAPSHOTS
from viewmart.sources.search_service import http_search
from viewmart.sources.warehouse import Draft

URL_TEMPLATE = "https://games.invalid/find?q={key}"


@pytest.fixture
def service(monkeypatch):
    """Return a helper that mocks ``urlopen`` with a sequence of outcomes and records request URLs."""

    def mock_responses(*outcomes):
        pending_outcomes = list(outcomes)
        requested_urls = []

        def fake_urlopen(url, timeout):
            requested_urls.append(url)
            outcome = pending_outcomes.pop(0)
            if isinstance(outcome, Exception):
                raise outcome
            if outcome != 200:
                raise urllib.error.HTTPError(url, outcome, "", {}, None)
            response = io.BytesIO("é".encode())
            response.status = outcome
            return response

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requested_urls

    return mock_responses


def test_search_retries_transient_failures_and_url_encodes_keys(service):
    requested_urls = service(TimeoutError(), 503, 200)
    assert http_search(URL_TEMPLATE, backoff=0)("mill+&+é#2") == (200, "é")
    assert requested_urls == ["https://games.invalid/find?q=mill+%26+%C3%A9%232"] * 3


def test_search_stops_on_client_error_or_after_max_attempts(service):
    service(404, TimeoutError(), TimeoutError())
    search_fn = http_search(URL_TEMPLATE, attempts=2, backoff=0)
    assert [search_fn("a"), search_fn("b")] == [(404, None), (None, None)]


def test_fetch_requests_only_missing_keys_and_skips_failed_titles(
    warehouse, store, frame
):
    store({SEARCHES: [search(40, "red+kiln")]})
    titles = ["Red Kiln", "Blue Reef", "BLUE: REEF", "Down", "-1", None]
    snapshots_df = frame(
        [make_snapshot(game_title=title) for title in titles], SNAPSHOTS
    )
    hit_response = (200, make_match_response(2))

    def fetch(search_fn, **options):
        fetched_df = fetch_missing_responses(
            warehouse, snapshots_df, search_fn, **options
        )
        return sorted_rows(fetched_df.select("game_title", "outcome", "game_id"))

    assert fetch(lambda key: hit_response if key == "blue+reef" else (None, None)) == [
        ("BLUE: REEF", "hit", "2"),
        ("Blue Reef", "hit", "2"),
        ("Down", "http_error", None),
    ]
    assert fetch(lambda key: hit_response) == []
    assert fetch(lambda key: hit_response, retry_failed=True) == [("Down", "hit", "2")]

    ids = sorted(
        row["search_id"] for row in warehouse.current().read(SEARCHES).collect()
    )
    assert ids[0] == 40 and len(set(ids)) == len(ids) == 4


def test_restarted_fetch_preserves_published_responses(warehouse, frame, monkeypatch):
    snapshots_df = frame(
        [make_snapshot(game_title=f"Game {i}") for i in range(20)], SNAPSHOTS
    )
    original_publish = Draft.publish

    def publish_then_crash(draft):
        original_publish(draft)
        raise OSError("made-up outage")

    def fetch():
        limits = {"connections": 2, "requests_per_task": 5}
        return fetch_missing_responses(
            warehouse, snapshots_df, lambda key: (404, None), **limits
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Draft, "publish", publish_then_crash)
        fetch()
    published_count = warehouse.current().read(SEARCHES).count()
    assert 0 < published_count < 20 and fetch().count() == 20 - published_count

    stored_rows = (
        warehouse.current().read(SEARCHES).select("search_id", "search_key").collect()
    )
    assert (
        [len(set(column)) for column in zip(*stored_rows)]
        == [len(stored_rows)] * 2
        == [20, 20]
    )
