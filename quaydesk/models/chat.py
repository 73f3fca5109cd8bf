"""Client for calling a hosted LLM from Spark executors."""

import json
import os
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext

# Schema of a call result: the answer on success, or the prompt and error reason on failure.
OUTCOME = pa.schema(
    {name: pa.string() for name in ("prompt_key", "answer", "prompt", "reason")}
)

# Fatal HTTP statuses: the endpoint or API key is wrong, so every prompt would fail.
_MISCONFIGURED = (401, 403, 404)
# Retryable HTTP statuses, in addition to 5xx server errors.
_BUSY = (408, 429)


@dataclass(frozen=True)
class ChatEndpoint:
    """A chat-completions endpoint. The API key is read from the executor environment to keep it out of query plans."""

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 60

    def __call__(self, prompt: str) -> str:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        body = json.dumps(
            {"model": self.model, "messages": [{"role": "user", "content": prompt}]}
        )
        request = urllib.request.Request(self.url, body.encode(), headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"] or ""


@dataclass(frozen=True)
class BulkCaller:
    """Sends a task's prompts on ``calls_per_task`` threads and writes results in chunks of ``calls_per_piece``.

    Transient failures are retried with exponential backoff, or after the ``Retry-After`` delay if one is given.
    """

    ask: Callable[[str], str]
    calls_per_task: int = 4
    calls_per_piece: int = 32
    attempts: int = 7
    first_pause_seconds: float = 1.0

    def answer_into(
        self, journal_path: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Process batches of ``prompt_key`` and ``prompt``, writing results under ``journal_path``. Returns no rows.

        The task writes its files directly, because Spark would discard its output if the task or job failed.
        A retried task skips prompts that already have a result in the journal.
        """
        fs, task_dir = FileSystem.from_uri(
            quote(f"{journal_path}/task={TaskContext.get().partitionId()}", safe="/:=@")
        )
        fs.create_dir(task_dir)
        processed_keys = set(
            pq.read_table(
                task_dir, schema=OUTCOME, columns=["prompt_key"], filesystem=fs
            )[0].to_pylist()
        )
        prompts = (
            row
            for batch in batches
            for row in batch.to_pylist()
            if row["prompt_key"] not in processed_keys
        )
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            for chunk in batched(prompts, self.calls_per_piece):
                futures = [pool.submit(self.outcome, **row) for row in chunk]
                results, file_id = [
                    future.result() for future in futures if not future.exception()
                ], uuid.uuid4().hex
                pq.write_table(
                    pa.Table.from_pylist(results, OUTCOME),
                    f"{task_dir}/.{file_id}",
                    filesystem=fs,
                )
                fs.move(f"{task_dir}/.{file_id}", f"{task_dir}/{file_id}.parquet")
                for future in futures:
                    future.result()
        return iter(())

    def outcome(self, prompt_key: str, prompt: str) -> dict[str, str]:
        """Send one prompt with retries and return its result. Raises only on errors that would affect every prompt."""
        for attempt in range(1, self.attempts + 1):
            try:
                return {"prompt_key": prompt_key, "answer": self.ask(prompt)}
            except (OSError, HTTPException) as error:
                status = error.code if isinstance(error, HTTPError) else None
                if status in _MISCONFIGURED:
                    raise
                if (
                    attempt == self.attempts
                    or status is not None
                    and status < 500
                    and status not in _BUSY
                ):
                    return {
                        "prompt_key": prompt_key,
                        "prompt": prompt,
                        "reason": f"{type(error).__name__}: {error}",
                    }
                retry_after = error.headers.get("Retry-After", "") if status else ""
                time.sleep(
                    int(retry_after)
                    if retry_after.isdigit()
                    else self.first_pause_seconds * 2 ** (attempt - 1)
                )
        raise ValueError("attempts must be at least 1.")
