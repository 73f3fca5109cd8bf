"""A triage reader backed by a hosted LLM, with a persistent response cache."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.rules import DOMAINS, FALLBACK_DOMAIN, NO_ENTITY
from quaydesk.models import chat
from quaydesk.operators.keyed import first_per_key, salted_join
from quaydesk.operators.reading import Reader
from quaydesk.session import checkpointed, register_module_for_executors
from quaydesk.sources.files import Folder
from quaydesk.sources.warehouse import Warehouse

CLASSIFY_PROMPT = (
    f"Sort this mail to a freight support desk into one of these topics: {'; '.join(DOMAINS)}. "
    f"Reply with the topic's name and nothing else, choosing {FALLBACK_DOMAIN} when in doubt.\n\n"
)
EXTRACT_PROMPT = (
    "Which shipment is this mail mainly about? Reply with only its container code, or its vessel's name and "
    f"number, as the mail writes it. Reply {NO_ENTITY} if it names neither.\n\n"
)
REPLY_PROMPT = (
    "Draft a short, warm plain-text mail that tells a customer where their shipment stands. "
    "State every fact in this record and invent none.\n\n"
)

_OUTCOME_SCHEMA = ", ".join(f"{name} string" for name in chat.OUTCOME.names)


@dataclass(frozen=True)
class HostedModel:
    """Sends each distinct prompt once and caches the response, keyed by a hash of the model ``name`` and prompt.

    Tasks write results incrementally in small chunks, so an interrupted run or lost executor loses at most one
    chunk per task. Failed prompts are recorded in ``warehouse.prompt_failures`` with their reason and retried on
    the next run. Every core calls the model by default; set ``tasks`` to limit parallelism and endpoint load.
    """

    warehouse: Warehouse
    name: str
    caller: chat.BulkCaller
    tasks: int | None = None

    def reader(self) -> Reader:
        """Build a reader for the classify, extract and reply steps.

        If the model gives no response, the message stays unread or, in the reply step, the template is used.
        """
        return Reader(
            lambda df, body: self._read(df, CLASSIFY_PROMPT, body),
            lambda df, body: self._read(df, EXTRACT_PROMPT, body),
            lambda df, cells: self._answer(
                df, REPLY_PROMPT, F.to_json(cells), "row_pos"
            ),
        )

    def _read(self, messages: DataFrame, instruction: str, body: Column) -> DataFrame:
        return self._answer(messages, instruction, body, "email_id").filter(
            body.isNull() | F.col("answer").isNotNull()
        )

    def _answer(
        self, df: DataFrame, instruction: str, input_text: Column, id_col: str
    ) -> DataFrame:
        prompt = F.concat(F.lit(instruction), input_text)
        keyed = checkpointed(
            df.withColumn(
                "prompt_key", F.sha2(F.concat(F.lit(f"{self.name}\n"), prompt), 256)
            )
        )
        prompts = keyed.filter("prompt_key IS NOT NULL").select(
            "prompt_key", prompt.alias("prompt")
        )
        answer_cache = self.warehouse.prompt_answers
        self._close_journal()
        self._ask(answer_cache.unseen(prompts.dropDuplicates(["prompt_key"]), keyed))
        self._close_journal()
        return salted_join(
            keyed, answer_cache.read_around(keyed), ["prompt_key"], [id_col]
        ).drop("prompt_key")

    def _journal(self) -> Folder:
        """Return the directory where tasks stage results for the next batch of answers."""
        batch_id = self.warehouse.prompt_answers.last_batch() + 1
        return Folder(
            self.warehouse.spark, f"{self.warehouse.root}/prompt_journal/{batch_id}"
        )

    def _ask(self, prompts: DataFrame) -> None:
        register_module_for_executors(chat.__name__)
        partitioned = prompts.repartition(
            self.tasks or prompts.sparkSession.sparkContext.defaultParallelism,
            "prompt_key",
        )
        calls = partitioned.mapInArrow(
            partial(self.caller.answer_into, self._journal().path), _OUTCOME_SCHEMA
        )
        calls.write.format("noop").mode("append").save()

    def _close_journal(self) -> None:
        """Commit the journal's results to the warehouse, whether from this run or an interrupted one."""
        if not (journal := self._journal()).has("."):
            return
        staged = self.warehouse.spark.read.schema(_OUTCOME_SCHEMA).parquet(journal.path)
        results = checkpointed(
            first_per_key(staged, ["prompt_key"], [F.asc_nulls_first("reason")])
        )
        failures = results.filter("reason IS NOT NULL").withColumn(
            "failed_at", F.current_timestamp()
        )
        if failure_count := failures.count():
            self.warehouse.prompt_failures.upsert(failures)
            logging.getLogger(__name__).warning(
                "%d prompts failed, and are listed in prompt_failures.", failure_count
            )
        self.warehouse.prompt_answers.append(results.filter("reason IS NULL"))
