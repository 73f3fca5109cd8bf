"""Parse and build the mail service's JSON payloads."""

from collections.abc import Callable
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaydesk.functions.text import empty_if_null

REPLY_PREFIX = "Re: "
FORWARD_PREFIX = "FWD: "

# Parse standard JSON of any size. By default the parser accepts some non-standard syntax and rejects long input.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

NEXT_LINK = "@odata.nextLink"
_PAGE_SCHEMA = f"struct<value: array<string>, `{NEXT_LINK}`: string, _seal: string>"
_MESSAGE_SCHEMA = """
    id string, conversationId string, `from` struct<emailAddress: struct<name: string, address: string>>,
    subject string, receivedDateTime string, isRead boolean, body struct<contentType: string, content: string>
"""

# JSON path of each message field used by the jobs.
_MESSAGE_FIELD_PATHS = {
    "email_id": "id",
    "thread_id": "conversationId",
    "from_name": "from.emailAddress.name",
    "from_email": "from.emailAddress.address",
    "subject": "subject",
    "received_text": "receivedDateTime",
    "is_read": "isRead",
    "content_type": "body.contentType",
    "content": "body.content",
}
MESSAGE_FIELDS = tuple(_MESSAGE_FIELD_PATHS)

_STRING_MARKER = "'"


def parse_page(page_json: Column) -> Column:
    """Parse a page into a struct of ``items`` (JSON strings), ``linked`` (has a next page) and ``is_error``.

    Returns null unless the page is a single complete JSON object. Spark's parser ignores anything after the first
    value, so the page is wrapped in an array with its own hash as a sentinel. The sentinel is parsed as the second
    element only if the page has no trailing content.
    """
    sentinel = F.xxhash64(page_json).cast("string")
    wrapped = F.concat(
        F.lit('{"pair":['), page_json, F.lit(',{"_seal":'), sentinel, F.lit("}]}")
    )
    parsed = F.from_json(
        wrapped,
        f"pair array<{_PAGE_SCHEMA}>, odd string",
        STRICT_JSON | {"columnNameOfCorruptRecord": "odd"},
    )

    def extract_page(parsed: Column) -> Column:
        page = F.get(parsed["pair"], 0)
        # The parser skips unreadable fields, whether the cause is a type mismatch or malformed JSON.
        is_valid = (F.get(parsed["pair"], 1)["_seal"] == sentinel) & (
            parsed["odd"].isNull() | _is_single_json_value(page_json)
        )
        is_error = page["value"].isNull() & F.array_contains(
            F.json_object_keys(page_json), "error"
        )
        page_struct = F.struct(
            _requote_string_items(page["value"], page_json).alias("items"),
            (page[NEXT_LINK] != "").alias("linked"),
            is_error.alias("is_error"),
        )
        return F.when(page.isNotNull() & is_valid, page_struct)

    return _evaluate_once(parsed, extract_page)


def parse_folder_list(folder_names: Column | str) -> Column:
    """Parse a mailbox's folder list. Null defaults to Inbox only; anything but an array of strings returns null."""
    folders_json = F.coalesce(folder_names, F.lit('["Inbox"]'))
    marked = F.from_json(_mark_strings(folders_json), "array<string>", STRICT_JSON)
    all_strings = F.forall(marked, lambda name: name.startswith(_STRING_MARKER))
    return F.when(
        _is_single_json_value(folders_json) & all_strings,
        F.from_json(folders_json, "array<string>", STRICT_JSON),
    )


def parse_item(item: Column) -> Column:
    """Parse an item with the message schema. Returns null unless the item is a JSON object."""
    return F.when(item.startswith("{"), F.from_json(item, _MESSAGE_SCHEMA, STRICT_JSON))


def extract_message_fields(item: Column, parsed: Column) -> dict[str, Column]:
    """Extract the fields of a parsed item. Missing and null fields are null, but a missing subject is empty."""
    fields = {
        name: reduce(getitem, path.split("."), parsed)
        for name, path in _MESSAGE_FIELD_PATHS.items()
    }
    is_subject_missing = ~F.array_contains(F.json_object_keys(item), "subject")
    fields["subject"] = F.coalesce(fields["subject"], F.when(is_subject_missing, ""))
    return fields


def build_outgoing_subject(is_reply: Column, subject: Column | str) -> Column:
    """Add the reply or forward prefix to a subject, even if it already has one."""
    return F.concat(
        F.when(is_reply, REPLY_PREFIX).otherwise(FORWARD_PREFIX), empty_if_null(subject)
    )


def build_outgoing_payload(recipient: Column, subject: Column, body: Column) -> Column:
    """Build the JSON request body for sending a plain-text message to a single recipient."""
    message = F.struct(
        subject.alias("subject"),
        F.struct(F.lit("Text").alias("contentType"), body.alias("content")).alias(
            "body"
        ),
        F.array(
            F.struct(F.struct(recipient.alias("address")).alias("emailAddress"))
        ).alias("toRecipients"),
    )
    return F.to_json(F.struct(message.alias("message")))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so Spark evaluates it once, however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _is_single_json_value(json_text: Column) -> Column:
    sentinel = F.xxhash64(json_text).cast("string")
    wrapped = F.concat(F.lit("["), json_text, F.lit(","), sentinel, F.lit("]"))
    return F.get(F.from_json(wrapped, "array<string>", STRICT_JSON), 1) == sentinel


def _mark_strings(json_text: Column) -> Column:
    """Prefix every JSON string and key with a marker. Parsed as text, ``"1"`` and ``1`` are otherwise identical."""
    return F.regexp_replace(
        json_text, r'"((?:[^"\\]++|\\.)*+)"', f'"{_STRING_MARKER}$1"'
    )


def _requote_string_items(items: Column, page_json: Column) -> Column:
    """Restore the quotes on items that were JSON strings. The page is reparsed only if it may contain one."""

    def requote(item: Column, marked_item: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(item)), F.lit("[]"))
        return F.when(marked_item.startswith(_STRING_MARKER), quoted).otherwise(item)

    marked_page = F.from_json(
        _mark_strings(page_json), f"`{_STRING_MARKER}value` array<string>", STRICT_JSON
    )
    may_have_quoted_object = page_json.contains('"{') | page_json.contains(r'"\u007')
    may_have_string = may_have_quoted_object | F.exists(
        items, lambda item: ~item.startswith("{")
    )
    return F.when(
        may_have_string,
        F.zip_with(items, marked_page[f"{_STRING_MARKER}value"], requote),
    ).otherwise(items)
