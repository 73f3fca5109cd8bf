"""Tests for batch calls to a hosted model. The model, URL and API key are fake, and no network requests are made."""

import json
from io import BytesIO
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from quaydesk import schemas
from quaydesk.models import chat, hosted
from quaydesk.models.chat import BulkCaller, ChatEndpoint
from quaydesk.operators.sheet import Sheet
from quaydesk.plans.triage import run_triage
from tests.building import fetch, create_df, create_inbox_df
from tests.comparing import sorted_rows


@pytest.fixture
def call_log(tmp_path):
    return tmp_path / "calls.jsonl"


@pytest.fixture
def run(spark, warehouse, call_log):
    """Return a function that runs triage against a stub model.

    The stub logs the prompts it answers and times out on those containing ``timeout_on``.
    Once ``max_calls`` calls have been logged, the next call aborts the job.
    """
    bodies = {
        "a": "where is BOX001",
        "b": "where is BOX001",
        "c": "so where is BOX001",
        "d": "thanks",
        "e": "cheers",
    }
    inbox_df = create_inbox_df(
        spark, [fetch(n, *message) for n, message in enumerate(bodies.items())]
    )
    sheet = Sheet(
        create_df(
            spark,
            schemas.SHEET,
            [(1, "BOX001", "Loaded", None), (2, "BOX002", "Lost", None)],
        )
    )

    def run_with_stub_model(
        timeout_on: str | None = None,
        max_calls: int | None = None,
        model_name: str = "small",
    ):
        def fake_endpoint(prompt: str) -> str:
            if (
                call_log.exists()
                and len(call_log.read_text().splitlines()) == max_calls
            ):
                raise RuntimeError("stopped by the test")
            if timeout_on and timeout_on in prompt:
                raise TimeoutError
            with call_log.open("a") as log:
                log.write(json.dumps(prompt) + "\n")
            if prompt.startswith(hosted.CLASSIFY_PROMPT):
                return "Track and Trace\n" if "where is" in prompt else "No idea"
            return (
                "box001"
                if prompt.startswith(hosted.EXTRACT_PROMPT)
                else " It is on board. "
            )

        client = BulkCaller(
            fake_endpoint, calls_per_task=1, calls_per_piece=2, attempts=1
        )
        model = hosted.HostedModel(
            warehouse, model_name, client, tasks=1 if max_calls else 2
        )
        return run_triage(warehouse, inbox_df, sheet, reader=model.reader())

    return run_with_stub_model


def test_each_distinct_prompt_is_sent_once_across_restarts(
    run, warehouse, call_log, stop_at
):
    with stop_at(warehouse.decisions, "append"):
        run()
    replies = dict(sorted_rows(run(), "email_id", "out_body"))
    assert replies == dict.fromkeys("abc", "It is on board.") | {
        "d": "thanks",
        "e": "cheers",
    }
    prompts = call_log.read_text().splitlines()
    assert len(prompts) == len(set(prompts)) == 4 + 2 + 1


def test_interrupted_run_preserves_completed_answers(run, call_log):
    with pytest.raises(Exception, match="stopped by the test"):
        run(max_calls=3)
    assert run().count() == 5
    prompts = call_log.read_text().splitlines()
    assert len(prompts) == len(set(prompts)) == 7


def test_cached_answers_are_not_shared_between_models(
    run, warehouse, call_log, stop_at
):
    with stop_at(warehouse.decisions, "append"):
        run()
    run(model_name="large")
    assert len(call_log.read_text().splitlines()) == 2 * 7


def test_failed_call_is_recorded_and_email_is_retried_on_next_run(run, warehouse):
    assert sorted_rows(run(timeout_on="so where"), "email_id") == [
        ("a",),
        ("b",),
        ("d",),
        ("e",),
    ]
    [(prompt, reason)] = sorted_rows(
        warehouse.prompt_failures.read(), "prompt", "reason"
    )
    assert prompt.endswith("so where is BOX001") and reason.startswith("TimeoutError")
    assert sorted_rows(run(), "email_id", "outcome") == [("c", "automated")]


def test_failed_reply_call_falls_back_to_template(run):
    assert (
        "Status: Loaded"
        in dict(sorted_rows(run(timeout_on="Loaded"), "email_id", "out_body"))["a"]
    )


def get_outcome_for_statuses(*statuses: int, **headers: str) -> dict:
    pending_statuses = list(statuses)

    def fake_endpoint(_prompt: str) -> str:
        if pending_statuses:
            raise HTTPError(
                "https://model.example", pending_statuses.pop(0), "", headers, None
            )
        return "fine"

    return BulkCaller(fake_endpoint, attempts=3).outcome("key", "prompt")


def test_only_transient_errors_are_retried_with_backoff_or_retry_after(monkeypatch):
    delays = []
    monkeypatch.setattr(chat, "time", SimpleNamespace(sleep=delays.append))
    assert get_outcome_for_statuses(429, 503)["answer"] == "fine"
    assert (
        "500"
        in get_outcome_for_statuses(429, 503, 500, **{"Retry-After": "30"})["reason"]
    )
    assert "400" in get_outcome_for_statuses(400)["reason"]
    with pytest.raises(HTTPError):
        get_outcome_for_statuses(401)
    assert delays == [1, 2, 30, 30]


def test_endpoint_sends_one_user_message(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer made-up"
        assert json.loads(request.data) == {
            "model": "m",
            "messages": [{"role": "user", "content": "question"}],
        }
        return BytesIO(b'{"choices": [{"message": {"content": "answer"}}]}')

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setenv("MADE_UP_KEY", "made-up")
    assert (
        ChatEndpoint("https://model.example/chat", "m", "MADE_UP_KEY")("question")
        == "answer"
    )
